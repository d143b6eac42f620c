"""Stream Parquet files from a landing directory, and replay a stored table as such a stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from panelmill.sources import files
from panelmill.sources.scratch import is_local_session, make_scratch_folder

# Small row groups let a replayed batch be split across all tasks, even if only a few tasks wrote it.
DELIVERY_ROW_GROUP_BYTES = 16 * 2**20

# State grows with the input, so keep it on executor disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_DEFAULTS` the session has not set. A streaming query copies them on start."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_session(spark):
        # Spark never coalesces state partitions, so the default would open 200 RocksDB instances on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Inbox:
    """The landing directory, checkpoint location and trigger settings of a file stream.

    With an ``interval``, such as ``"10 minutes"``, the query keeps running. Without one it processes the available
    files and stops, which suits scheduled jobs.
    """

    path: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in the directory and its subdirectories."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(schema)
            .options(recursiveFileLookup=True, **rate_limit)
            .parquet(self.path)
        )

    def start(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start the streaming query, calling ``write_batch`` with each micro-batch and its id."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        with _apply_state_defaults(df.sparkSession):
            return writer.foreachBatch(write_batch).trigger(**trigger).start()


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[..., StreamingQuery],
    *inputs: DataFrame,
    batches: int = 3,
) -> str:
    """Replay a stored table through ``start_query(spark, inbox, folder, *inputs)`` and return the scratch folder.

    Rows arrive in ``arrival_col`` order, in batches of similar size. The query stops after each batch, so every
    batch after the first also restarts it from its checkpoint.
    """
    spark = df.sparkSession
    folder = make_scratch_folder(spark, "stream")
    inbox = Inbox(
        files.join_path(folder, "inbox"), files.join_path(folder, "checkpoint")
    )
    quantiles = [i / batches for i in range(1, batches)]
    bounds = df.agg(
        array_distinct(percentile_approx(arrival_col, quantiles, 100)).cast(
            "array<string>"
        )
    ).first()[0]
    after_bounds = [
        col(arrival_col) > lit(bound).cast(df.schema[arrival_col].dataType)
        for bound in bounds or ()
    ]
    staging_dir = files.join_path(folder, "waiting")
    batched_df = df.withColumn(
        "delivery", sum((is_after.cast("int") for is_after in after_bounds), lit(0))
    )
    batched_df.write.option("parquet.block.size", DELIVERY_ROW_GROUP_BYTES).parquet(
        staging_dir, partitionBy="delivery"
    )

    # Seed the inbox with a zero-row file so the query writes its tables even if no data arrives.
    df.limit(0).write.parquet(inbox.path)
    for batch_index in range(len(after_bounds) + 1):
        partition_dir = files.join_path(staging_dir, f"delivery={batch_index}")
        if files.exists(spark, partition_dir):
            files.move(
                spark, partition_dir, files.join_path(inbox.path, str(batch_index))
            )
        start_query(spark, inbox, folder, *inputs).awaitTermination()
    return folder
