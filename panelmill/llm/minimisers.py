"""Co-locate all identical windows of a corpus without shuffling each window individually.

A window's minimiser is the smallest hash among its grams, the shorter substrings inside it. Identical windows have the
same minimiser, and so do most adjacent windows. A *run* of consecutive windows with one minimiser, also known as a
super-k-mer, is shuffled as a single string to that minimiser's bucket (Deorowicz et al., "KMC 2", 2015). The runs that
share a minimiser form a *family*, and a window can repeat only within its family. Hashes determine how runs are
partitioned; only their text determines what is a repeat.

Two techniques limit bucket skew. Runs are deduplicated before the shuffle and again as they are read from it. A family
with very many distinct runs, such as at the boundary of a common passage, is re-split with longer grams until it breaks
into smaller families.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from panelmill.llm import arrays, parcels
from panelmill.llm.arrays import (
    run_start_mask,
    lookup_sorted,
    hash_integers,
    parent_indices,
    slices_by_size,
    concat_ranges,
    find_runs,
)
from panelmill.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    releasing_shuffles,
    repartition_small_input,
)
from panelmill.llm.texts import slice_bytes, factorize
from panelmill.sources.scratch import interim_tables, materialize

# Bytes of text split per chunk, of runs that a task buffers before packing them, and of runs per bucket.
SPLIT_CHUNK_BYTES = 2**20
SHUFFLE_BUFFER_BYTES = 16 * 2**20
BUCKET_BYTES = 16 * 2**20
# Batch sizes for comparing runs and for computing window minimisers.
FAMILY_BATCH_BYTES = 4 * 2**20
WINDOWS_PER_BATCH = 2**14
# A family is re-split before the shuffle if it has at least `HEAVY_RUNS` distinct runs in a sample of one text in
# `SAMPLE_RATE`. The list of such families is broadcast, so its size is capped. It only rebalances work between tasks
# and never changes the result.
SAMPLE_RATE = 128
HEAVY_RUNS = 32
MAX_HEAVY_FAMILIES = 1_000_000

_EMPTY_RUNS = pa.RecordBatch.from_pylist([], parcels.RUN_SCHEMA)


class TextUnits(NamedTuple):
    """Texts as sequences of bytes or words. ``edges`` holds their offsets in ``data``, or None for one unit per byte."""

    data: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray | None = None


@dataclass(frozen=True)
class WindowStrategy(ABC):
    """Defines a window and when it counts as a repeat. A compared family has at most ``family_bytes`` of text."""

    size: int
    gram: int
    family_bytes: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.size:
            raise ValueError(
                "a window must be at least as long as its grams, and those cannot be empty"
            )

    @property
    def longer_grams(self) -> list[int]:
        """The gram lengths for re-splitting. Each gives a quarter as many grams per window, and the last only one."""
        gram_lengths = []
        grams_per_window = self.size - self.gram + 1
        while grams_per_window > 1:
            grams_per_window = math.ceil(grams_per_window / 4)
            gram_lengths.append(self.size - grams_per_window + 1)
        return gram_lengths

    @abstractmethod
    def units(self, texts: pa.Array) -> TextUnits:
        """Split documents or runs into units."""

    @abstractmethod
    def among_copies(
        self, runs: pa.RecordBatch, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given an id for each run's text, return the indices of runs left to compare and of fully repeated runs."""

    @abstractmethod
    def repeats(self, runs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield `to_document_spans` output for the repeated windows in runs grouped by family, smallest first."""


def to_document_spans(
    runs: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert spans within the selected runs to spans within their documents."""
    run_starts = runs["start"].to_numpy()[rows]
    doc_keys = {name: runs[name].take(rows) for name in ("doc_id", "text_hash")}
    return doc_keys | {"start": run_starts + starts, "end": run_starts + ends}


def _full_run_spans(runs: pa.RecordBatch) -> Columns:
    return to_document_spans(
        runs,
        np.arange(len(runs)),
        np.zeros(len(runs), np.int32),
        runs["length"].to_numpy(),
    )


def batch_by_family(runs: pa.RecordBatch, limit: int) -> Batches:
    """Split runs that are grouped by family into batches of about ``limit`` bytes, keeping each family intact."""
    family_starts, run_counts = find_runs(run_start_mask(runs["family"].to_numpy()))
    for family_slice in slices_by_size(
        np.add.reduceat(pc.binary_length(runs["text"]).to_numpy(), family_starts), limit
    ):
        yield runs.slice(
            family_starts[family_slice.start], run_counts[family_slice].sum()
        )


def _compute_minimisers(
    values: np.ndarray, window_size: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the minimiser changes, its new values, and the windows that start with it."""
    batch_results = []
    for batch_start in range(0, len(values) - window_size + 1, WINDOWS_PER_BATCH):
        batch = values[
            batch_start : batch_start + WINDOWS_PER_BATCH + window_size - 1
        ].astype(np.uint64)
        gram_hashes = arrays.sliding_hashes(batch, gram) * arrays.MIX_1
        minimisers = arrays.sliding_minima(gram_hashes, window_size - gram + 1)
        change_points = np.flatnonzero(run_start_mask(minimisers))
        batch_results.append(
            (
                batch_start + change_points,
                minimisers[change_points],
                batch_start
                + np.flatnonzero(gram_hashes[: len(minimisers)] == minimisers),
            )
        )
    change_points, minimisers, leading_positions = map(
        np.concatenate, zip(*batch_results)
    )
    return (
        change_points[run_start_mask(minimisers)],
        minimisers[run_start_mask(minimisers)],
        leading_positions,
    )


def _split_into_runs(
    texts: pa.RecordBatch, windows: WindowStrategy, gram: int
) -> pa.RecordBatch:
    """Split documents, or existing runs, into runs using grams of length ``gram``."""
    units = windows.units(texts["text"])
    window_size = windows.size
    if len(units.values) < window_size:
        return _EMPTY_RUNS
    change_points, minimisers, leading_positions = _compute_minimisers(
        units.values, window_size, gram
    )
    split_points = np.sort(np.append(change_points, units.bounds))
    rows = np.searchsorted(units.bounds[1:-1], split_points[:-1], "right")
    window_counts = (
        np.minimum(split_points[1:], units.bounds[rows + 1] - window_size + 1)
        - split_points[:-1]
    ).clip(0)

    # Only periodic text keeps a minimiser for more windows than a window has grams. Its segments duplicate each other.
    max_windows = window_size - gram + 1
    segment_counts = -(-window_counts // max_windows)
    parents = parent_indices(segment_counts)
    offsets = max_windows * concat_ranges(np.zeros_like(segment_counts), segment_counts)
    rows = rows[parents]
    starts = split_points[parents] + offsets
    window_counts = np.minimum(window_counts[parents] - offsets, max_windows)
    spans = np.stack([starts, starts + window_counts + window_size - 1])
    columns = {
        "doc_id": texts["doc_id"].take(rows),
        "text_hash": texts["text_hash"].take(rows),
        "start": texts["start"].to_numpy()[rows] + starts - units.bounds[rows],
        "length": window_counts + window_size - 1,
        "family": hash_integers(
            minimisers[np.searchsorted(change_points, starts, "right") - 1]
        ).view(np.int64),
        "recurs": np.searchsorted(leading_positions, starts + window_counts - 1)
        > np.searchsorted(leading_positions, starts),
        "text": slice_bytes(
            units.data, *(spans if units.edges is None else units.edges[spans])
        ),
    }
    return pa.record_batch(columns).cast(parcels.RUN_SCHEMA)


def _family_totals(
    runs: pa.RecordBatch, weights: np.ndarray | None = None
) -> np.ndarray:
    """For each run, return the number of runs in its family, or the sum of their ``weights`` if given."""
    family_ids = factorize(runs["family"])
    return np.bincount(family_ids, weights)[family_ids]


def _deduplicate_runs(
    runs: pa.RecordBatch, windows: WindowStrategy
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Resolve duplicate runs. Return the runs left to compare, and the fully repeated runs with null text."""
    shares_family = _family_totals(runs) > 1
    candidates = runs.filter(shares_family)
    pending_indices, repeated_indices = windows.among_copies(
        candidates, factorize(candidates["text"])
    )
    repeated_runs = (
        candidates.drop_columns("text")
        .take(repeated_indices)
        .append_column("text", pa.nulls(len(repeated_indices), pa.binary()))
    )
    return (
        pa.concat_batches(
            [runs.filter(~shares_family), candidates.take(pending_indices)]
        ),
        repeated_runs,
    )


def _select_candidate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the runs that may contain a repeat, grouped by family (smallest first), and their family sizes in bytes."""
    runs = runs.filter(
        (_family_totals(runs) > 1) | runs["recurs"].to_numpy(zero_copy_only=False)
    )
    family_bytes = _family_totals(runs, pc.binary_length(runs["text"]).to_numpy())
    order = np.lexsort((runs["family"].to_numpy(), family_bytes))
    return runs.take(order), family_bytes[order]


def _split_documents(
    docs: pa.RecordBatch, windows: WindowStrategy, heavy: list[np.ndarray]
) -> list[pa.RecordBatch]:
    """Split a chunk into runs, re-splitting the families in each ``heavy`` list. The finest pending runs come last."""
    runs, repeated_runs = _deduplicate_runs(
        _split_into_runs(docs, windows, windows.gram), windows
    )
    batches = [repeated_runs]
    for families, gram in zip(heavy, windows.longer_grams):
        is_heavy = lookup_sorted(families, runs["family"].to_numpy()) >= 0
        batches.append(runs.filter(~is_heavy))
        runs, repeated_runs = _deduplicate_runs(
            _split_into_runs(runs.filter(is_heavy), windows, gram), windows
        )
        batches.append(repeated_runs)
    return [*batches, runs]


def _find_largest_families(
    docs: DataFrame, windows: WindowStrategy, heavy: Broadcast
) -> np.ndarray:
    """Return the families that still have many distinct runs after the known heavy ones are re-split."""
    runs = map_chunks(
        docs,
        lambda chunk: _split_documents(chunk, windows, heavy.value)[-1],
        "family bigint, text binary",
    )
    run_counts = runs.groupBy("family").agg(
        count_distinct(xxhash64("text")).alias("runs")
    )
    largest = (
        run_counts.where(col("runs") >= HEAVY_RUNS)
        .orderBy(desc("runs"))
        .limit(MAX_HEAVY_FAMILIES)
    )
    return np.sort(largest.toArrow()["family"].to_numpy())


def _detect_heavy_families(sample: DataFrame, windows: WindowStrategy) -> Broadcast:
    """Broadcast the sorted families with many distinct runs in the sample, one array per successive gram length."""
    sc = sample.sparkSession.sparkContext
    heavy = sc.broadcast([])
    for _ in windows.longer_grams:
        if not len(families := _find_largest_families(sample, windows, heavy)):
            break
        heavy = sc.broadcast([*heavy.value, families])
    return heavy


def _pack_runs_for_shuffle(
    batches: Batches,
    windows: WindowStrategy,
    heavy: list[np.ndarray],
    bucket_count: int,
    dictionary: bytes,
) -> Iterator[Columns]:
    buffer = []

    def drain_buffer() -> pa.RecordBatch:
        runs = pa.concat_batches(buffer)
        buffer.clear()
        return runs

    for docs in iter_chunks(batches, SPLIT_CHUNK_BYTES):
        buffer += _split_documents(docs, windows, heavy)
        if sum(runs.nbytes for runs in buffer) >= SHUFFLE_BUFFER_BYTES:
            yield parcels.pack(drain_buffer(), bucket_count, dictionary)
    if buffer:
        yield parcels.pack(drain_buffer(), bucket_count, dictionary)


def _compare_families(
    runs: pa.RecordBatch, windows: WindowStrategy
) -> Iterator[Columns]:
    """Yield the repeated spans in a batch of complete families, first re-splitting any that are too large to compare."""
    comparable_batches = []
    for gram in windows.longer_grams:
        runs, family_bytes = _select_candidate_runs(runs)
        first_oversized = np.searchsorted(family_bytes, windows.family_bytes, "right")
        comparable_batches.append(runs[:first_oversized])
        runs, repeated_runs = _deduplicate_runs(
            _split_into_runs(runs[first_oversized:], windows, gram), windows
        )
        yield _full_run_spans(repeated_runs)
    yield from windows.repeats(
        _select_candidate_runs(pa.concat_batches([*comparable_batches, runs]))[0]
    )


def _compare_distinct(
    runs: pa.RecordBatch, windows: WindowStrategy
) -> Iterator[Columns]:
    """Run `_compare_families` on the distinct texts, and propagate each text's spans to all its duplicates.

    Duplicates that survive deduplication are in documents that cannot repeat each other, so all get the same spans.
    """
    text_ids = factorize(runs["text"])
    order = np.argsort(text_ids, kind="stable")
    group_starts, group_sizes = find_runs(run_start_mask(text_ids[order]))
    distinct_runs = dict(zip(runs.column_names, runs.take(order[group_starts]).columns))
    surrogate_columns = {
        "text_hash": np.arange(len(group_starts)),
        "start": np.zeros(len(group_starts), np.int32),
    }
    for spans in _compare_families(
        pa.record_batch(distinct_runs | surrogate_columns), windows
    ):
        group_ids = spans["text_hash"].to_numpy()
        starts, ends = (
            np.repeat(spans[name], group_sizes[group_ids]) for name in ("start", "end")
        )
        yield to_document_spans(
            runs,
            order[concat_ranges(group_starts[group_ids], group_sizes[group_ids])],
            starts,
            ends,
        )


def _find_repeats_in_bucket(
    bucket: Iterable[tuple[bytes, bytes]], windows: WindowStrategy, dictionary: bytes
) -> Iterator[Columns]:
    runs = _EMPTY_RUNS
    for batch in parcels.unpack(bucket, 2 * BUCKET_BYTES, dictionary):
        yield _full_run_spans(batch.filter(batch["text"].is_null()))
        runs, repeated_runs = _deduplicate_runs(
            pa.concat_batches([runs, batch.filter(batch["text"].is_valid())]), windows
        )
        yield _full_run_spans(repeated_runs)
    runs, _ = _select_candidate_runs(runs)
    for family_batch in batch_by_family(runs, FAMILY_BATCH_BYTES):
        yield from _compare_distinct(family_batch, windows)


def _find_repeats_in_partition(
    batches: Batches, windows: WindowStrategy, dictionary: bytes
) -> Iterator[Columns]:
    for bucket in parcels.group_by_bucket(batches):
        yield from _find_repeats_in_bucket(bucket, windows, dictionary)


def _layout(texts: DataFrame, windows: WindowStrategy) -> tuple[int, int]:
    """Return the partition count, capped by the session config, and the bucket count, which scales with the text size.

    Each partition gets the same number of buckets, which its task processes sequentially.
    """
    spark = texts.sparkSession
    # A run has about half as many windows as a window has grams, and overlaps the next by all but one unit of a window.
    expansion_factor = 1 + 2 * (windows.size - 1) / (windows.size - windows.gram + 2)
    run_bytes = expansion_factor * (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    bucket_count = max(
        math.ceil(run_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    partition_count = min(
        bucket_count, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return partition_count, partition_count * math.ceil(bucket_count / partition_count)


def _text_hash(docs: DataFrame) -> Column:
    """Return a hash that distinguishes rows with the same id. Every run carries it, so it is constant if ids are unique."""
    duplicate_ids = (
        docs.groupBy(col("doc_id").cast("bigint")).count().where(col("count") > 1)
    )
    return lit(0).cast("bigint") if duplicate_ids.isEmpty() else xxhash64("text")


def with_repeated_spans(
    docs: DataFrame, windows: WindowStrategy, eligible: DataFrame | None = None
) -> DataFrame:
    """Add ``spans``: the units of each document covered by repeated windows, as unordered spans that may overlap.

    Only the ``eligible`` documents (all by default) are compared. The others get null, as do those without a repeat.
    """
    spark = docs.sparkSession
    text_hash = _text_hash(docs)
    key_columns = (
        col("doc_id").cast("bigint"),
        text_hash.alias("text_hash"),
        lit(0).alias("start"),
    )
    texts = (docs if eligible is None else eligible).select(*key_columns, "text")

    partition_count, bucket_count = _layout(texts, windows)
    with interim_tables(spark) as store:
        sample = store(texts.where(pmod(xxhash64("text"), lit(SAMPLE_RATE)) == 0))
        heavy = _detect_heavy_families(sample, windows)
        dictionary = parcels.train_dictionary(sample)

    pack_runs = partial(
        _pack_runs_for_shuffle,
        windows=windows,
        bucket_count=bucket_count,
        dictionary=dictionary,
    )
    packed_runs = map_batches(
        repartition_small_input(texts),
        lambda rows: pack_runs(rows, heavy=heavy.value),
        parcels.PACKED_RUNS_SCHEMA,
    )
    buckets = packed_runs.repartitionById(
        partition_count, col("bucket") % partition_count
    ).sortWithinPartitions("bucket")

    find_repeats = partial(
        _find_repeats_in_partition, windows=windows, dictionary=dictionary
    )
    repeated_spans = map_batches(
        buckets, find_repeats, "doc_id bigint, text_hash bigint, start int, end int"
    )
    by_document = repeated_spans.groupBy(col("doc_id").alias("marked_id"), "text_hash")
    with releasing_shuffles(spark):
        spans = materialize(
            by_document.agg(collect_set(struct("start", "end")).alias("spans"))
        )
    join_condition = [
        col("doc_id").eqNullSafe(col("marked_id")),
        text_hash == col("text_hash"),
    ]
    return (
        repartition_small_input(docs)
        .join(spans, join_condition, "left")
        .drop("marked_id", "text_hash")
    )
