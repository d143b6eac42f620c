"""Checkpoint each stage of a long job, so that a later application can resume where an earlier one stopped."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from panelmill.errors import log
from panelmill.sources.files import exists, join_path, read_text, write_text


def _table_fingerprint(table: DataFrame) -> int:
    """Return a hash that changes when a file containing rows is added to a stored table, removed or rewritten."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        table.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
        or 0
    ) % 2**64


class CheckpointedStages:
    """A sequence of stages that starts from stored ``inputs`` and checkpoints each output table in ``folder``.

    Every attempt writes to a unique path, and only then writes a completion marker keyed by its upstream table. So a
    partially written table is never reused, nor is one derived from different inputs or from a stage that has since
    been recomputed. Code and parameter changes aren't detected and require a new folder. Checkpoints are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Iterable[DataFrame]):
        self._spark, self._folder = spark, folder
        self._latest = "-".join(f"{_table_fingerprint(table):016x}" for table in inputs)

    def advance(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the next stage's output, computing it only if no completed checkpoint exists."""
        marker_path = join_path(
            self._folder, "_finished", f"{name}-after-{self._latest}"
        )
        table_name = read_text(self._spark, marker_path)
        if table_name and exists(self._spark, join_path(self._folder, table_name)):
            log.info("%s was finished earlier, as %s", name, table_name)
        else:
            table_name = f"{name}-{uuid.uuid4().hex}"
            compute().write.parquet(join_path(self._folder, table_name))
            write_text(self._spark, marker_path, table_name)
        self._latest = table_name
        return self._spark.read.parquet(join_path(self._folder, table_name))
