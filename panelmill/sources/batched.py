"""Merge-on-read Parquet tables for streams. Each micro-batch adds one part, so write cost scales with batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from panelmill.operators.changes import apply_changes
from panelmill.operators.joins import join_null_safe
from panelmill.sources import files
from panelmill.sources.lake import parquet_overwrite

PARTS_PER_BASE = 16

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def make_upsert_merge(
    key: Sequence[str], removed: Column | None = None
) -> MergeFunction:
    """Build a merge function that upserts the latest row per key, or deletes the key where ``removed`` is true."""

    def merge(base: DataFrame, parts: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "batch_id").alias(name)
            for name in base.columns
            if name not in key
        ]
        return apply_changes(
            base, parts.groupBy(*key).agg(*latest_values), key, removed
        )

    return merge


@dataclass(frozen=True)
class BatchedTable:
    """A table read as ``fold(base, parts)``: a base snapshot merged with later batches' rows, tagged by ``batch_id``.

    Every `PARTS_PER_BASE` batches, the table is compacted into a new base. Bases alternate between two folders and
    parts rotate through a ring buffer of folders, so live data is never overwritten. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: MergeFunction

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among``, whose columns must be part of the key."""
        last_batch, slot = self._latest_base()
        base = self._scan(self._base(slot), self.schema)
        parts = self._scan(
            files.join_path(self.path, "parts"), f"{self.schema}, batch_id bigint"
        )
        inputs = (
            (base.limit(0), parts)
            if last_batch is None
            else (base, parts.where(col("batch_id") > last_batch))
        )
        if among is not None:
            inputs = [
                join_null_safe(df, among, among.columns, "left_semi") for df in inputs
            ]
        return self.fold(*inputs)

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial snapshot that precedes the first batch, unless a base already exists."""
        last_batch, slot = self._latest_base()
        if last_batch is None:
            self._store_base(rows, 1 - slot, last_batch=-1)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch as a part and return it. Batch IDs count up from 0; a replayed batch overwrites its part."""
        last_batch, slot = self._latest_base()
        if batch_id - (-1 if last_batch is None else last_batch) > PARTS_PER_BASE:
            self._store_base(self.read(), 1 - slot, last_batch=batch_id - 1)
        part_path = files.join_path(self.path, "parts", str(batch_id % PARTS_PER_BASE))
        return parquet_overwrite(
            rows.withColumn("batch_id", lit(batch_id).cast("bigint")), part_path
        )

    def _base(self, slot: int) -> str:
        return files.join_path(self.path, f"base_{slot}")

    def _marker(self, slot: int) -> str:
        return files.join_path(self._base(slot), "_last_batch")

    def _latest_base(self) -> tuple[int | None, int]:
        """Return the last batch ID and folder slot of the latest committed base. The ID is None if there is no base."""
        markers = [files.read_text(self.spark, self._marker(slot)) for slot in (0, 1)]
        return max(
            (
                (int(text), slot)
                for slot, text in enumerate(markers)
                if text.endswith("\n")
            ),
            default=(None, 1),
        )

    def _store_base(self, rows: DataFrame, slot: int, last_batch: int) -> None:
        parquet_overwrite(rows, self._base(slot))
        files.write_text(self.spark, self._marker(slot), f"{last_batch}\n")

    def _scan(self, folder: str, schema: str) -> DataFrame:
        files.make_folder(self.spark, folder)
        return self.spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
