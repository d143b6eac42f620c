"""Build training sequences by power-of-two decomposition, without padding or mixing documents.

A document of 11 tokens becomes sequences of 8, 2 and 1. Sequences of equal length form a bucket, and a training batch
is drawn from one bucket (Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    floor,
    lit,
    spark_partition_id,
    when,
)

from panelmill.llm.arrays import sizes_to_offsets, parent_indices
from panelmill.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    repartition_small_input,
)
from panelmill.llm.texts import unflatten
from panelmill.llm.tokens import ENCODING_BYTES, Encoder
from panelmill.operators.joins import join_summary
from panelmill.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, place_in_task bigint"


def _decompose(doc_tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and length: full-length ones first, then one per set bit of the remainder."""
    powers = longest >> np.arange(longest.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] %= 2
    return parent_indices(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_tokens)), counts.ravel()
    )


def _encode_and_split(
    batches: Batches, encoder: Broadcast, longest: int
) -> Iterator[Columns]:
    bucket_sizes = Counter()
    for docs in iter_chunks(batches, ENCODING_BYTES):
        ids, doc_offsets = encoder.value.encode(docs["text"])
        doc_indices, lengths = _decompose(np.diff(doc_offsets), longest)
        offsets = sizes_to_offsets(lengths)
        positions = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            positions[lengths == length] = bucket_sizes[length] + np.arange(count)
            bucket_sizes[length] += count
        yield {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "ids": unflatten(ids, offsets),
            "place_in_task": positions,
        }


def _assign_sequence_ids(sequences: DataFrame, longest: int) -> DataFrame:
    """Add each sequence's index in its bucket (``place``) and a global ``sequence_id``, longest bucket first."""
    length = col("length")
    powers = [2**exponent for exponent in range(longest.bit_length())]
    counts = materialize(sequences.groupBy(length, "task").count())
    bucket_sizes = counts.groupBy(length).sum("count").take(len(powers))
    bucket_offsets = [
        sum(size for seq_length, size in bucket_sizes if seq_length > power)
        for power in powers
    ]

    preceding_count = F.sum("count").over(
        Window.partitionBy(length).orderBy("task")
    ) - col("count")
    offset_array = array(
        [F.max(when(length == power, col("earlier"))) for power in powers]
    ).alias("from_earlier")
    task_offsets = (
        counts.withColumn("earlier", preceding_count).groupBy("task").agg(offset_array)
    )

    exponent = bit_count(length - 1)
    position = col("from_earlier")[exponent] + col("place_in_task")
    index_cols = {
        "place": position,
        "sequence_id": lit(bucket_offsets)[exponent] + position,
    }
    return join_summary(
        sequences, task_offsets, "task", spread="place_in_task"
    ).withColumns(index_cols)


def pack_by_powers_of_two(
    docs: DataFrame, encoder: Encoder, longest: int = 4096, batch_tokens: int = 2**19
) -> DataFrame:
    """Tokenize the documents and split each into sequences with power-of-two lengths, longest first.

    Each row is one sequence: its ``doc_id``, its ``start`` offset within that document's ``doc_tokens``, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. ``sequence_id`` is contiguous from 0, longest bucket
    first. Within a bucket, every ``batch`` except the last holds ``batch_tokens`` tokens.

    Sequences in a bucket are numbered in input order. This needs a summary table with one row per task, and the tokens
    are not shuffled as long as that table is small enough to broadcast. The order is materialized, so the ids stay
    stable if an executor is lost.

    A null or empty text gives one sequence containing only the end-of-text token. Rows with a duplicate or null
    ``doc_id`` are packed normally. There is no limit on text length. Other columns are ignored, and empty input gives
    empty output.
    """
    if (
        longest < 1
        or longest.bit_count() != 1
        or batch_tokens < longest
        or batch_tokens % longest
    ):
        raise ValueError(
            "longest must be a power of two, and batch_tokens a multiple of it"
        )
    split_fn = partial(
        _encode_and_split,
        encoder=docs.sparkSession.sparkContext.broadcast(encoder),
        longest=longest,
    )
    sequences = map_batches(
        repartition_small_input(docs.select("doc_id", "text")), split_fn, _PIECE_SCHEMA
    )
    sequences = materialize(sequences.withColumn("task", spark_partition_id()))
    batch = floor(col("place") * col("length") / batch_tokens).alias("batch")
    return _assign_sequence_ids(sequences, longest).select(
        "sequence_id", batch, "doc_id", "start", "length", "doc_tokens", "ids"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet table partitioned by length."""
    sequences.write.partitionBy("length").parquet(path)
