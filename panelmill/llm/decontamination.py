"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Both sides get the same normalisation: A to Z are lowercased, and every ASCII character other than a letter or digit
separates words. The automaton holds every benchmark window, so one scan of a text finds all matches, and the corpus
needs no shuffle. Stepping through an automaton is slow, so it scans only the words that pass a prefilter built from the
windows. The prefilter has no false negatives, and only the automaton confirms a match.
"""

import math
from collections.abc import Iterable
from functools import cached_property, partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    length,
    lit,
    md5,
    pmod,
    size,
    xxhash64,
)

from panelmill.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    parent_indices,
    concat_ranges,
)
from panelmill.llm.sieve import PREFILTER_ENTRY_SCHEMA, Sieve, build_prefilter_entries
from panelmill.llm.tasks import (
    Columns,
    PassthroughColumns,
    extend_chunks,
    map_chunks,
    repartition_small_input,
)
from panelmill.llm.texts import (
    LETTERS_AND_DIGITS,
    SPANS_TYPE,
    Spans,
    Words,
    to_list_array,
)
from panelmill.sources.scratch import interim_tables, materialize

# Bytes of window data per automaton. Every Python worker needs about 40 times as much memory to hold the automaton.
AUTOMATON_BYTES = 4 * 2**20
CONTAMINATION_COLUMNS = (
    "n_words",
    "n_hit",
    "item_ids",
    "word_spans",
    "char_spans",
    "contaminated",
)


def _extract_windows(items: pa.RecordBatch, window_words: int) -> Columns:
    words = Words.of(items["text"], LETTERS_AND_DIGITS)
    item_ids = items["item_id"].take(parent_indices(words.window_counts(window_words)))
    return {
        "window": words.windows(window_words),
        "item_id": item_ids,
        **build_prefilter_entries(words, window_words),
    }


class _Matcher:
    """Matcher for distinct windows and their item ids. Each Python worker builds the automaton once, on first use."""

    def __init__(self, windows: pa.Table):
        self.windows = windows["window"].to_pylist()
        self.item_ids = windows["item_ids"].combine_chunks()
        self.widths = np.array(
            [window.count(b" ") for window in self.windows], np.int64
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(self.windows):
            automaton.add_word(self._spelled(window), window_id)
        automaton.make_automaton()
        return automaton

    @staticmethod
    def _spelled(normalised: bytes) -> str:
        """Decode one character per byte, with a space on both sides of every word so that only whole words match."""
        return " " + normalised.decode("latin-1")

    def scan(
        self, words: Words, candidate_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the window id of every match among the candidate words.

        A match may cross the boundary between two texts.
        """
        sizes = words.ends[candidate_indices] - words.starts[candidate_indices] + 1
        data = words.data[
            concat_ranges(words.starts[candidate_indices], sizes)
        ].tobytes()
        matches = (
            self._automaton.iter(self._spelled(data)) if self.windows and data else ()
        )
        byte_ends, window_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        word_ends = np.searchsorted(sizes_to_offsets(sizes), byte_ends)
        widths = self.widths[window_ids]
        first_words = candidate_indices[word_ends - widths]
        is_contiguous = candidate_indices[word_ends - 1] - first_words == widths - 1
        return first_words[is_contiguous], window_ids[is_contiguous]


def _to_char_spans(spans: Spans, words: Words) -> Spans:
    """Convert word spans to code point spans in the original texts."""
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    first_words = words.bounds[spans.rows]
    byte_offsets = (
        words.text_starts[spans.rows],
        words.starts[first_words + spans.starts],
        words.ends[first_words + spans.ends - 1],
    )
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in byte_offsets
    )
    return spans._replace(starts=starts - text_starts, ends=ends - text_starts)


def _merge_item_ids(
    existing_ids: pa.Array, rows: np.ndarray, window_ids: np.ndarray, matcher: _Matcher
) -> pa.Array:
    """Return the sorted union of each row's existing item ids and the item ids of its matched windows."""
    rows, window_ids = np.unique([rows, window_ids], axis=1)
    item_lists = pa.concat_arrays(
        [matcher.item_ids.take(window_ids).cast(existing_ids.type), existing_ids]
    )
    item_rows = np.repeat(
        np.append(rows, np.arange(len(existing_ids))),
        item_lists.value_lengths().fill_null(0).to_numpy(),
    )
    items = pa.table({"row": item_rows, "item": item_lists.flatten()}).group_by(
        ["row", "item"], use_threads=False
    )
    items = items.aggregate([]).sort_by([("row", "ascending"), ("item", "ascending")])
    return to_list_array(
        items["row"].to_numpy(), items["item"].combine_chunks(), len(existing_ids)
    )


def _suspects(docs: pa.RecordBatch, sieve: Broadcast) -> Columns:
    """Return the texts with at least one word that passes the prefilter."""
    words = Words.of(docs["text"], LETTERS_AND_DIGITS)
    return docs.filter(
        np.diff(np.searchsorted(sieve.value.passing(words), words.bounds)) > 0
    )


def _scan_chunk(docs: pa.RecordBatch, sieve: Broadcast, matcher: Broadcast) -> Columns:
    """Scan a chunk and merge the new matches with its existing ones."""
    words = Words.of(docs["text"], LETTERS_AND_DIGITS)
    first_words, window_ids = matcher.value.scan(words, sieve.value.passing(words))
    rows = np.searchsorted(words.bounds, first_words, "right") - 1
    starts = first_words - words.bounds[rows]
    ends = starts + matcher.value.widths[window_ids]
    rows, starts, ends, window_ids = np.stack([rows, starts, ends, window_ids])[
        :, ends <= words.counts[rows]
    ]

    existing_spans = Spans.merging(docs["word_spans"])
    spans = Spans(
        *merge_spans(*np.hstack([[rows, starts, ends], existing_spans[:3]])), len(docs)
    )
    return {
        "n_words": words.counts,
        "n_hit": spans.lengths(),
        "item_ids": _merge_item_ids(docs["item_ids"], rows, window_ids, matcher.value),
        "word_spans": spans.column(),
        "char_spans": _to_char_spans(spans, words).column(),
    }


def _merge_scans_by_digest(scans: Iterable[DataFrame]) -> DataFrame:
    """Run the scans sequentially and aggregate their matches by the ``digest`` of the text."""
    match_columns = ["word_spans", "item_ids"]
    hits = [
        materialize(
            scan.where("n_hit > 0").select(md5("text").alias("digest"), *match_columns)
        )
        for scan in scans
    ]
    aggregations = [flatten(collect_set(name)).alias(name) for name in match_columns]
    return materialize(
        reduce(DataFrame.union, hits).groupBy("digest").agg(*aggregations)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A question and its
    answers can be separate rows with the same id. The added columns are ``n_words``; ``n_hit``, the number of words
    covered by a match; ``contaminated``; the sorted ``item_ids`` that matched; and the matched ranges, as
    ``word_spans`` and as ``char_spans`` in code points of the original text. Spans are zero-based and end-exclusive.

    The total size of the windows is checked before they are broadcast. Above ``automaton_bytes`` they are sharded
    across several automata, which gives the same result at the cost of one join and a second scan of the corpus. That
    scan materializes the candidate texts that may contain a window, and the additional automata scan only those.

    A null or empty text has no words, on either side, and an empty benchmark matches nothing. An item with a null id
    still matches words but is omitted from ``item_ids``. Duplicate items count once. Each document row is scanned
    independently and in full.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    extract_windows = partial(_extract_windows, window_words=window_words)
    item_windows = map_chunks(
        benchmark.select("item_id", "text"),
        extract_windows,
        f"window binary, item_id {id_type}, {PREFILTER_ENTRY_SCHEMA}",
    )
    windows = materialize(
        item_windows.groupBy("window", "width", "hash", "bits").agg(
            collect_set("item_id").alias("item_ids")
        )
    )
    total_bytes = (
        windows.agg(F.sum(length("window") + size("item_ids"))).first()[0] or 1
    )
    shard_count = math.ceil(total_bytes / automaton_bytes)
    sieve = spark.sparkContext.broadcast(Sieve.of(windows))

    def scan_shard(rows: DataFrame, shard_id: int) -> DataFrame:
        shard = windows.where(pmod(xxhash64("window"), lit(shard_count)) == shard_id)
        matcher = spark.sparkContext.broadcast(_Matcher(shard.toArrow()))
        added_schema = f"n_words bigint, n_hit bigint, item_ids array<{id_type}>, word_spans {SPANS_TYPE}, char_spans {SPANS_TYPE}"
        return extend_chunks(
            rows, partial(_scan_chunk, sieve=sieve, matcher=matcher), added_schema
        )

    passthrough = PassthroughColumns(docs, "text")
    null_matches = {
        "word_spans": lit(None).cast(SPANS_TYPE),
        "item_ids": lit(None).cast(f"array<{id_type}>"),
    }
    rows = repartition_small_input(passthrough.rows).withColumns(null_matches)
    if shard_count > 1:
        with interim_tables(spark) as store:
            candidates = store(
                map_chunks(
                    rows.select("text"), partial(_suspects, sieve=sieve), "text binary"
                )
            )
            prior_matches = _merge_scans_by_digest(
                scan_shard(candidates.withColumns(null_matches), shard_id)
                for shard_id in range(1, shard_count)
            )
        rows = rows.drop(*null_matches).join(
            prior_matches, md5("text") == col("digest"), "left"
        )
    return passthrough.restore(
        scan_shard(rows, 0).withColumn("contaminated", col("n_hit") > 0),
        *CONTAMINATION_COLUMNS,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        find_contamination(passthrough.rows, benchmark, window_words).where(
            ~col("contaminated")
        )
    )
