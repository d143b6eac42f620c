"""Parquet tables partitioned by period and updated at the partition level."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelmill.errors import CheckFailed
from panelmill.operators.changes import apply_changes
from panelmill.operators.totals import in_periods
from panelmill.sources import files

Periods = Collection[int | None]

# The placeholder Spark uses in folder names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is unique on ``key`` and partitioned by ``period``, which is one of the key columns.

    Any Parquet reader can read it. Assumes a single writer at a time. Updates are planned per partition, so a
    high-cardinality column should be bucketed before it is used as the partition column.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    period: str

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read all partitions, or only those in ``periods``. A table that was never written reads as empty."""
        files.make_folder(self.spark, self.path)
        df = self._scan(self.path)
        return df if periods is None else df.where(in_periods(self.period, periods))

    def initialize(self, df: DataFrame) -> None:
        """Run the initial load unless it has already completed. An interrupted load is redone."""
        marker = files.join_path(self.path, "_initialized")
        if not files.exists(self.spark, marker):
            self._write(df, self.path, "static")
            files.write_text(self.spark, marker, "")

    def replace(self, df: DataFrame, periods: Periods) -> None:
        """Overwrite the partitions in ``periods`` with ``df``, leaving all other partitions untouched.

        ``df`` must not be derived from this table, so that an interrupted call can safely be retried.
        """
        self._prepare()
        self._overwrite_periods(df, periods)

    def rewrite(
        self, periods: Periods, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions in ``periods`` by applying ``transform``, which must be idempotent.

        Overwriting a partition is not atomic, so its new contents are first staged and marked as pending.
        If a pending rewrite is interrupted, the next update to the table completes it.
        """
        self._prepare()
        if any(files.exists(self.spark, self._folder(period)) for period in periods):
            self._write(transform(self.read(periods)), self._staged, "static")
            files.write_text(self.spark, self._pending, json.dumps(list(periods)))
            self._finish_rewrite()
        elif periods:
            self._write(transform(self.read(periods)), self.path, "dynamic")

    def merge(self, changes: DataFrame, removed: Column | None = None) -> None:
        """Upsert ``changes`` by key, deleting the keys for which ``removed`` is true."""
        periods = [
            period for (period,) in changes.select(self.period).distinct().collect()
        ]
        # Every task writes one file per partition, so rebalance small change sets into few tasks to limit small files.
        rebalanced_df = changes.hint("rebalance", *self.key)
        self.rewrite(
            periods,
            lambda existing_df: apply_changes(
                existing_df, rebalanced_df, self.key, removed
            ),
        )

    @property
    def _staged(self) -> str:
        return files.join_path(self.path, "_rewrite", "rows")

    @property
    def _pending(self) -> str:
        return files.join_path(self.path, "_rewrite", "pending_periods.json")

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _prepare(self) -> None:
        if any(
            path.endswith(".parquet") for path in files.entries(self.spark, self.path)
        ):
            raise CheckFailed(
                f"{self.path} is not stored by {self.period}; changing a period would hide its rows"
            )
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        pending_json = files.read_text(self.spark, self._pending)
        if pending_json:
            self._overwrite_periods(self._scan(self._staged), json.loads(pending_json))
            files.write_text(self.spark, self._pending, "")

    def _overwrite_periods(self, df: DataFrame, periods: Periods) -> None:
        folders = [self._folder(period) for period in periods]
        old_file_by_folder = {
            folder: next(files.entries(self.spark, folder), None) for folder in folders
        }
        self._write(df.where(in_periods(self.period, periods)), self.path, "dynamic")
        # Dynamic overwrite skips partitions with no new rows, so truncate any that still have their old files.
        for folder, old_file in old_file_by_folder.items():
            if old_file and files.exists(self.spark, old_file):
                df.select(self._columns).drop(self.period).limit(0).write.parquet(
                    folder, mode="overwrite"
                )

    def _folder(self, period: int | None) -> str:
        return files.join_path(
            self.path, f"{self.period}={_NULL_PARTITION if period is None else period}"
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).select(self._columns)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.select(self._columns).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(path, mode="overwrite", partitionBy=self.period)
