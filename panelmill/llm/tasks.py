"""Run vectorised Python functions over DataFrame partitions in chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmill.llm.arrays import run_start_mask, slices_by_size
from panelmill.sources.files import join_path, write_bytes
from panelmill.sources.scratch import make_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, pa.Array | np.ndarray | list]

# Approximate bytes of text that a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 2 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed there."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = join_path(
        make_scratch_folder(spark, "code"), f"panelmill-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a few small files across all cores. Return any other input unchanged."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = estimated_bytes < n_cores * spark._jconf.filesMaxPartitionBytes()
    return (
        df.repartition(n_cores)
        if is_small and 0 < len(df.inputFiles()) < n_cores
        else df
    )


def iter_chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that rows with the same key are never split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _release_memory_after(batches: Batches) -> Batches:
    """Release unused memory when a task finishes. Workers are reused and would otherwise stay at peak memory usage."""
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing the columns declared in ``output_ddl``."""
    _ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))
    as_batch = partial(_as_batch, schema=schema)
    return df.mapInArrow(
        lambda batches: _release_memory_after(map(as_batch, func(batches))), output_ddl
    )


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, producing the columns declared in ``output_ddl``."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), output_ddl)


def extend_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], added_ddl: str
) -> DataFrame:
    """Add or replace the columns declared in ``added_ddl``. ``func`` must return one value per row of each chunk."""
    _ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    schema = to_arrow_schema(added_schema)
    passthrough_cols = [name for name in df.columns if name not in schema.names]

    def append_columns(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            columns = (
                chunk.select(passthrough_cols).columns
                + _as_batch(func(chunk), schema).columns
            )
            yield pa.record_batch(columns, names=passthrough_cols + schema.names)

    output_schema = StructType(
        [df.schema[name] for name in passthrough_cols] + added_schema.fields
    )
    return df.mapInArrow(
        lambda batches: _release_memory_after(append_columns(batches)), output_schema
    )


class PassthroughColumns:
    """Temporarily aliases the columns an operator does not read, to avoid name collisions with its own columns."""

    def __init__(self, table: DataFrame, *input_cols: str):
        self._names = {
            name if name in input_cols else f"_other_{i}": name
            for i, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, which replace any columns of the same name."""
        columns = [
            df[alias].alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*columns, *added_cols)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files right after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
