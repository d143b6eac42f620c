"""Exact skew handling for LSH band buckets that a common passage has filled with dissimilar documents.

Uses prefix filtering. Sort every shingle set by ascending frequency. If the overlap of two sets covers 80% of each,
their first shared shingle lies in the first fifth of both, their *prefixes* (Chaudhuri, Ganti and Kaushik, "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006). If that shingle is rare, the pair lands in a small bucket for
that shingle. If it is frequent, both prefixes contain a frequent shingle, and only such nodes need to stay in the
skewed buckets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, lit, row_number, xxhash64

from panelmill.llm.arrays import parent_indices
from panelmill.llm.odd_sketch import Similarity
from panelmill.llm.tasks import Columns, map_chunks
from panelmill.llm.texts import LOWER_CASE, Words
from panelmill.sources.scratch import Materializer

MEMBER_COLUMNS = ["bucket", "band", "node", "component", "n_shingles"]


def _explode_shingles(nodes: pa.RecordBatch, similarity: Similarity) -> Columns:
    hashes, sizes = similarity.shingle_hashes(Words.of(nodes["text"], LOWER_CASE))
    return (
        nodes.drop_columns("text")
        .take(parent_indices(sizes))
        .append_column("shingle", pa.array(hashes.view(np.int64)))
    )


def _build_prefixes(
    skewed_nodes: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Return each node's prefix shingles, with the number of nodes that contain each shingle as ``holders``.

    A shingle confined to one component cannot link components, so it ranks as the rarest and is omitted.
    """
    schema = "node bigint, component bigint, n_shingles bigint, shingle bigint"
    node_shingles = map_chunks(
        skewed_nodes, partial(_explode_shingles, similarity=similarity), schema
    )
    can_link = (F.min("component") < F.max("component")).alias("can_link")
    shared_shingles = store(
        node_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), can_link)
        .where("can_link")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    ranked = node_shingles.join(shared_shingles, "shingle").withColumn(
        "rank", frequency_rank.cast("bigint")
    )
    return store(
        ranked.where(100 * col("rank") >= similarity.percent * col("n_shingles"))
    )


def split_skewed_buckets(
    members: DataFrame,
    is_skewed: Column,
    texts: DataFrame,
    similarity: Similarity,
    store: Materializer,
) -> DataFrame | None:
    """Return new bucket assignments that preserve the same pairs of similar nodes, or None if no bucket is skewed.

    A shingle is frequent if it occurs in more than sqrt(n) of the n nodes in skewed buckets.
    """
    skewed_nodes = (
        members.where(is_skewed).select("node", "component", "n_shingles").distinct()
    )
    if not (node_count := skewed_nodes.count()):
        return None
    prefixes = _build_prefixes(
        skewed_nodes.join(texts.select("node", "text"), "node"), similarity, store
    )
    is_frequent = col("holders") > math.isqrt(node_count)
    retained_members = members.where(is_skewed).join(
        prefixes.where(is_frequent), "node", "semi"
    )

    # Key each bucket by a hash of its members, so the shingles of one shared sentence collapse into a single bucket.
    bucket_key = bit_xor(xxhash64("node")).over(Window.partitionBy("shingle"))
    rebucketed_members = (
        prefixes.where(~is_frequent)
        .withColumns({"bucket": bucket_key, "band": lit(0)})
        .select(MEMBER_COLUMNS)
        .distinct()
    )
    return (
        members.where(~is_skewed)
        .select(MEMBER_COLUMNS)
        .union(retained_members.select(MEMBER_COLUMNS))
        .union(rebucketed_members)
    )
