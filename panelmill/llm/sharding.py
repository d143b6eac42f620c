"""Assign records to weighted shards using rendezvous hashing.

Each shard scores a record by hashing the record key with the shard id, and the lowest score wins. Adding a shard
therefore only moves records into that shard, and removing one only moves its own records. Scores are scaled so that
shard sizes are proportional to the weights (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", 2005).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from panelmill.llm.tasks import PassthroughColumns
from panelmill.operators.ordered import number_rows
from panelmill.sources.scratch import interim_tables

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]

_FRACTION_BITS = 52


def shard_of(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, so 7 and "7" share a shard, as do all null keys."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        score = -log((hash_bits + 0.5) / 2**_FRACTION_BITS) / weight
        return struct(score.alias("waiting_time"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)),
        lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return array_min(scores)["shard"]


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column without a shuffle. It depends only on the key, so duplicate keys share a shard."""
    return df.withColumn("shard", shard_of(col(key), shards))


def assign_slots(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is the zero-based row number in the shard, ordered by key.

    This sorts the records, so pass only the columns needed for a shard index. The sort can split a shard or a duplicate
    key across partitions, which avoids skew. Null keys sort first. Rows with the same key get consecutive slots in
    read order. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(df)
    keyed_df = passthrough.rows.withColumn(
        "key", passthrough.rows[df.columns.index(key)]
    )
    with interim_tables(df.sparkSession) as store:
        shard_df = store(
            assign_shards(keyed_df, shards, "key").withColumn(
                "arrival", monotonically_increasing_id()
            )
        )
        numbered_df = number_rows(shard_df, "shard", ["key", "arrival"])
    return passthrough.restore(
        numbered_df.withColumn("slot", col("position") - 1), "shard", "slot"
    )


def find_moved_records(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records that move when shards or weights change, with their ``old_shard`` and new ``shard``."""
    assignments_df = assign_shards(df, new_shards, key).withColumn(
        "old_shard", shard_of(col(key), old_shards)
    )
    return assignments_df.where(col("shard") != col("old_shard"))


def write_shards(df: DataFrame, path: str, shards: Shards, key: str = "doc_id") -> None:
    """Write records to a new Parquet table partitioned by shard. Spark splits large shards across tasks."""
    assign_shards(df, shards, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
