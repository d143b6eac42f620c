"""FracMinHash document sketches, implemented with built-in Spark functions only.

A sketch keeps every shingle hash in the lowest fixed fraction of the hash range. It grows with its text, so unlike a
fixed-size sketch it supports containment queries such as finding a paragraph in a book. The union of sketches is the
sketch of the union (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelmill.sources.scratch import materialize
from panelmill.spec import Names, as_list

SHINGLE_WORDS = 5
# On average, one in every `SCALE` hashes is kept.
SCALE = 8


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once per row, where Spark would otherwise re-evaluate it for every array element."""
    return transform(array(value), body)[0]


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Keep the hashes in the lowest ``1 / scale`` of the range. This also converts a sketch to a larger scale."""
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's sorted, distinct 63-bit shingle hashes that fall below the threshold.

    Words are split on ASCII whitespace and lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. A null or blank text has an empty sketch, and a very short one may too. There is no limit on text length.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(
                    *[
                        get(word_hashes, start + offset)
                        for offset in range(shingle_words)
                    ]
                ),
                1,
            )

        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_words, lit(0)))
        return when(size(word_hashes) > 0, transform(starts, hash_at)).otherwise(
            array()
        )

    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
    hashes = _evaluate_once(
        transform(words, lambda word: xxhash64(word)), hash_shingles
    )
    return sort_array(array_distinct(downsample_sketch(hashes, scale)))


def union_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference; null if the query sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts; null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the `sketch` of each row's ``text`` as ``sketch``. Rows are independent, and nothing is shuffled."""
    return docs.withColumn("sketch", sketch(col("text"), scale, shingle_words))


def merge_sketches(fingerprinted: DataFrame, by: Names = ()) -> DataFrame:
    """Merge sketches per group, or globally, into one row per ``hash``, as a whole source may not fit in one array."""
    return (
        fingerprinted.select(*as_list(by), explode_outer("sketch").alias("hash"))
        .dropna(subset="hash")
        .distinct()
    )


def estimate_collection_containment(
    fingerprinted: DataFrame, collection: DataFrame
) -> DataFrame:
    """For each ``doc_id``, estimate the ``containment`` of its shingles in a collection's merged sketch.

    Both inputs must use the same scale. Rows with the same id, including null, count as one document. The containment
    of an empty sketch is null.
    """
    doc_hashes = fingerprinted.select(
        "doc_id", explode_outer("sketch").alias("hash")
    ).distinct()
    collection_hashes = materialize(
        collection.select("hash", lit(True).alias("known")).distinct()
    )
    matched_fraction = try_divide(count("known"), count("hash"))
    return (
        doc_hashes.join(collection_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(matched_fraction.alias("containment"))
    )
