"""Joins that handle skewed keys. All of them are null-safe: null keys match each other."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from panelmill.spec import Names, as_list

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 * 2**20
ROWS_PER_LANE = 10_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Names, how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality. Each join key appears once in the result."""
    right_aliases = {name: f"_right_{name}" for name in as_list(on)}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the automatic broadcast join threshold."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets (``lanes``) for each.

    Only the `MAX_HOT_KEYS` most frequent keys are salted. Any other key holds at most 1 / `MAX_HOT_KEYS` of the table
    and is joined unsalted. Keys are stored as hashes to bound their size; a collision only salts an extra key.
    """

    lanes: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, on: Names) -> "HotKeys":
        """Detect hot keys by counting rows per key, which runs one aggregation over the key columns."""
        hot_counts = (
            rows.groupBy(xxhash64(*as_list(on)).alias("_key"))
            .count()
            .where(col("count") > ROWS_PER_LANE)
        )
        num_buckets = least(
            ceil(col("count") / ROWS_PER_LANE), lit(MAX_SALT_BUCKETS)
        ).alias("_lanes")
        hot_keys = (
            hot_counts.orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .select("_key", num_buckets)
            .toArrow()
        )
        return cls(
            rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Names,
        spread: Names,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Perform an inner or left join, salting each hot key with a hash of the ``spread`` columns.

        Matching ``lookup`` rows are replicated to every salt bucket, so there should be few per key. Spark picks
        the join strategy from the input sizes unless ``hint`` specifies one.
        """
        join_keys = as_list(on)
        if self.lanes is not None:
            num_buckets = coalesce("_lanes", lit(1))
            # Cast first: equal keys have the same hash only if their types match.
            key_hash = xxhash64(
                *[col(name).try_cast(rows.schema[name].dataType) for name in join_keys]
            )
            rows = self._with_lane(
                rows, key_hash, pmod(xxhash64(*as_list(spread)), num_buckets)
            )
            lookup = self._with_lane(
                lookup, key_hash, explode(sequence(lit(0), num_buckets - 1))
            )
            join_keys.append("_lane")
        return join_null_safe(
            rows, lookup.hint(hint) if hint else lookup, join_keys, how
        ).drop("_lane")

    def _with_lane(self, df: DataFrame, key: Column, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(broadcast(self.lanes), key == col("_key"), "left")
        return with_bucket_counts.withColumn("_lane", salt).drop("_key", "_lanes")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: Names, spread: Names, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, detecting and salting hot keys; see `HotKeys.join`."""
    return HotKeys.of(rows, on).join(rows, lookup, on, spread, how)


def _bounded_head(rows: DataFrame) -> DataFrame:
    """Return the leading rows, up to and including the first that exceeds the broadcast row or byte limit."""
    head = rows.limit(BROADCAST_ROWS + 1)
    if all(
        isinstance(field.dataType, NumericType | BooleanType | DatetimeType)
        for field in rows.schema
    ):
        return head.withColumn("_bytes", lit(0))
    row_bytes = octet_length(to_json(struct("*")))
    running_window = (
        Window.partitionBy("_task")
        .orderBy("_task")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_bytes = F.sum("_own_bytes").over(running_window)
    with_sizes = head.withColumns(
        {"_own_bytes": row_bytes, "_task": spark_partition_id()}
    ).withColumn("_bytes", running_bytes)
    return with_sizes.where(col("_bytes") - col("_own_bytes") <= BROADCAST_BYTES).drop(
        "_task", "_own_bytes"
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Names, spread: Names, how: str = "inner"
) -> DataFrame:
    """Join group-level aggregates, such as yearly totals, to each row.

    The summary is evaluated eagerly. If it is small enough, it is broadcast to avoid shuffling ``rows``;
    otherwise the join falls back to `join_skewed`.
    """
    head = _bounded_head(summary).toArrow()
    if (
        head.num_rows > BROADCAST_ROWS
        or head["_bytes"].to_numpy().max(initial=head.nbytes) > BROADCAST_BYTES
    ):
        return join_skewed(rows, summary, on, spread, how)
    collected_summary = rows.sparkSession.createDataFrame(
        head.drop_columns("_bytes"), summary.schema
    )
    return join_null_safe(rows, broadcast(collected_summary), on, how)
