"""Store a corpus as a single stream of token ids in `panelmill.llm.plane_format` files, written in parallel.

The folder can be on any file system accessible to both Spark and ``pyarrow.fs``. Each task attempt writes to unique
file names, and the manifest that Spark commits at the end lists only files from successful attempts. Orphaned files
from a lost executor are therefore never read, and a folder without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from panelmill.llm.arrays import slices_by_size
from panelmill.llm.plane_format import Layout, PlaneReader, PlaneWriter
from panelmill.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    releasing_shuffles,
)
from panelmill.llm.texts import unflatten
from panelmill.llm.tokens import ENCODING_BYTES, Encoder
from panelmill.operators.ordered import number_rows
from panelmill.sources.files import exists, qualify_path, join_path, make_folder
from panelmill.sources.scratch import materialize

MANIFEST = "manifest"
IDS_PER_READ = 2**20
IDS_PER_TASK = 2**26


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    batches: Batches,
    uri: str,
    encoder: Broadcast,
    plane_bits: int,
    block_ids: int,
    file_ids: int,
) -> Iterator[Columns]:
    file_system, folder = _open_folder(uri)
    partition_id = TaskContext.get().partitionId()
    chunks = iter_chunks(batches, min(ENCODING_BYTES, file_ids))
    for file_index, first_chunk in enumerate(chunks):
        file_name = f"ids-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.planes"
        with file_system.open_output_stream(join_path(folder, file_name)) as stream:
            writer = PlaneWriter(
                stream, Layout(encoder.value.id_bytes, plane_bits, block_ids)
            )
            for docs in chain([first_chunk], chunks):
                writer.add(docs["doc_id"], *encoder.value.encode(docs["text"]))
                if writer.n_ids >= file_ids:
                    break
            writer.finish()
            n_bytes = stream.tell()
        yield {
            "file": [file_name],
            "n_docs": [writer.n_docs],
            "n_ids": [writer.n_ids],
            "n_bytes": [n_bytes],
        }


def write_token_files(
    df: DataFrame,
    folder: str,
    encoder: Encoder,
    plane_bits: int = 8,
    block_ids: int = 2**16,
    file_ids: int = 2**26,
) -> DataFrame:
    """Tokenize documents, write them to a new folder in ascending ``doc_id`` order, and return the manifest.

    Blocks of ``block_ids`` token ids are split into byte planes, or bit planes if ``plane_bits`` is 1. Each file holds
    whole documents and is closed once it reaches ``file_ids`` ids. The manifest has one row per ``file``, with its
    ``start`` offset in the stream, ``n_docs``, ``n_ids`` and ``n_bytes``. Texts are shuffled once and encoded once.

    A null or empty text is stored as just the end-of-document token. Null document ids sort first, rows with the same
    id are ordered by text hash, and duplicate rows are all written. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = df.sparkSession
    manifest_path = join_path(folder, MANIFEST)
    if exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    make_folder(spark, folder)
    options = {"plane_bits": plane_bits, "block_ids": block_ids, "file_ids": file_ids}
    write = partial(
        _write_files,
        uri=qualify_path(spark, folder),
        encoder=spark.sparkContext.broadcast(encoder),
        **options,
    )
    sorted_df = df.select("doc_id", "text").orderBy("doc_id", xxhash64("text"))
    with releasing_shuffles(spark):
        file_df = materialize(
            map_batches(
                sorted_df,
                write,
                "file string, n_docs bigint, n_ids bigint, n_bytes bigint",
            )
        )

    start = (col("running_total") - col("n_ids")).alias("start")
    manifest_df = number_rows(file_df, [], ["file"], accumulate="n_ids").select(
        "file", start, "n_docs", "n_ids", "n_bytes"
    )
    manifest_df.write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def _read_files(batches: Batches, uri: str) -> Iterator[Columns]:
    file_system, folder = _open_folder(uri)
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(
            join_path(folder, manifest_entry["file"])
        ) as stream:
            reader = PlaneReader(stream)
            for row_slice in slices_by_size(np.diff(reader.bounds), IDS_PER_READ):
                bounds = reader.bounds[row_slice.start : row_slice.stop + 1]
                yield {
                    "doc_id": reader.doc_ids[row_slice],
                    "start": manifest_entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": unflatten(
                        reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a single binary value of packed little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(join_path(folder, MANIFEST))
    n_files, n_ids = manifest_df.agg(
        count("*"), coalesce(F.sum("n_ids"), lit(0))
    ).first()
    n_partitions = max(
        n_ids // IDS_PER_TASK + 1, min(n_files, spark.sparkContext.defaultParallelism)
    )
    read = partial(_read_files, uri=qualify_path(spark, folder))
    return map_batches(
        manifest_df.repartition(n_partitions),
        read,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
