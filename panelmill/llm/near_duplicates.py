"""Near-duplicate detection: generate candidates with MinHash LSH, filter with odd sketches, verify on full shingle sets.

Exact duplicates collapse into one *node*, and nodes that share a band key form a *bucket*. A bucket's pairs are never
materialized as a table. Each node is first compared with a few leaders, which connects a group of any size at linear
cost. Only buckets that still span several components get an all-pairs comparison, and then only across components;
skewed buckets are first split by `panelmill.llm.crowds`.

All comparisons run in *tiles* of bounded size. A *tile member* row assigns a node to a tile's left side, right side or
both, and a task compares the two sides. Only edges that merge two components are emitted.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from panelmill.llm.arrays import run_start_mask, slices_by_size, concat_ranges
from panelmill.llm.crowds import MEMBER_COLUMNS, split_skewed_buckets
from panelmill.llm.odd_sketch import Similarity, hamming_distance, estimated_similarity
from panelmill.llm.tasks import (
    Batches,
    Columns,
    PassthroughColumns,
    iter_chunks,
    map_batches,
    releasing_shuffles,
    repartition_small_input,
    align_batches_to_groups,
)
from panelmill.llm.texts import LOWER_CASE, Words, flatten, unflatten
from panelmill.operators.graph import components_from_edges
from panelmill.operators.joins import HotKeys
from panelmill.sources.scratch import Materializer, interim_tables, materialize

# A tile compares two blocks of nodes. Node weight is shingle count plus a constant, bounding a block's text and rows.
BLOCK_WEIGHT = 250_000
NODE_WEIGHT = 500
LEADERS_PER_NODE = 4
# A bucket is skewed if more than one block of it lies outside its main component. Retry with new leaders as long as
# each attempt shrinks the unresolved members of skewed buckets below this fraction of their previous count.
SHRINKAGE_THRESHOLD = 0.75
PAIRS_PER_BATCH = 2**15
ROWS_PER_BATCH = 2**11

_SKETCH_SCHEMA = "doc_id bigint, row_key binary, digest binary, n_shingles bigint, bands array<bigint>, odd binary"
_TILE_MEMBER_SCHEMA = "tile bigint, band int, node bigint, component bigint, is_left boolean, is_right boolean"


def _compute_sketches(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    slices = (
        batch[offset : offset + ROWS_PER_BATCH]
        for batch in batches
        for offset in range(0, len(batch), ROWS_PER_BATCH)
    )
    for docs in iter_chunks(slices):
        words = Words.of(docs["text"], LOWER_CASE)
        data, word_offsets = words.normal_form()
        hashes, sizes = similarity.shingle_hashes(words)
        bands, sketches = similarity.sketch(hashes, sizes)
        row_offsets = np.arange(len(docs) + 1)
        yield {
            "doc_id": docs["doc_id"],
            "row_key": docs["row_key"],
            "digest": [
                xxhash.xxh128_digest(data[start:end])
                for start, end in pairwise(word_offsets[words.bounds])
            ],
            "n_shingles": sizes,
            "bands": pa.ListArray.from_arrays(
                row_offsets * bands.shape[1], bands.ravel()
            ),
            "odd": unflatten(sketches.ravel(), row_offsets * sketches.shape[1]),
        }


def _find_candidate_pairs(
    members: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) row indices of same-tile pairs that pass the odd-sketch filter, most similar first per batch.

    Pairs within a component need no edge, and a pair that shares an earlier band is handled by that band's tile.
    """
    tiles = np.cumsum(run_start_mask(members["tile"].to_numpy()))
    components = members["component"].to_numpy()
    is_left, is_right = (
        members[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    sketches = flatten(members["odd"])[0].view(np.uint64).reshape(len(members), -1)
    bands = members["bands"].flatten().to_numpy().reshape(len(members), -1)
    is_earlier_band = np.arange(bands.shape[1]) < members["band"].to_numpy()[:, None]

    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    starts = np.searchsorted(tiles[right_rows], tiles[left_rows])
    n_pairs = np.searchsorted(tiles[right_rows], tiles[left_rows], "right") - starts
    for chunk in slices_by_size(n_pairs, PAIRS_PER_BATCH):
        left = np.repeat(left_rows[chunk], n_pairs[chunk])
        right = right_rows[concat_ranges(starts[chunk], n_pairs[chunk])]
        is_mirrored = is_right[left] & is_left[right] & (left > right)
        left, right = np.stack([left, right])[
            :, (components[left] != components[right]) & ~is_mirrored
        ]
        estimates = estimated_similarity(
            hamming_distance(sketches[left], sketches[right])
        )
        candidates = np.flatnonzero(estimates >= similarity.least_estimate)
        left, right = np.stack([left, right])[
            :, candidates[np.argsort(-estimates[candidates])]
        ]
        is_new = ~((bands[left] == bands[right]) & is_earlier_band[left]).any(axis=1)
        yield left[is_new], right[is_new]


def _filter_candidates(batches: Batches, similarity: Similarity) -> Batches:
    """Keep the tile members that appear in a candidate pair. Only these need their text joined in."""
    for members in align_batches_to_groups(batches, "tile"):
        is_candidate = np.zeros(len(members), bool)
        for left, right in _find_candidate_pairs(members, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield members.filter(is_candidate)


def _find_root(parents: dict[int, int], component: int) -> int:
    while (parent := parents.get(component, component)) != component:
        parents[component] = component = parents.get(parent, parent)
    return component


def _verify_candidates(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    """Yield component edges for candidate pairs that pass the exact Jaccard check and aren't already connected."""
    for members in align_batches_to_groups(iter_chunks(batches), "tile"):
        shingle_sets = similarity.full_sets(members["text"])
        components = members["component"].to_pylist()
        parents = {}
        for left_rows, right_rows in _find_candidate_pairs(members, similarity):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                left_root = _find_root(parents, components[left])
                right_root = _find_root(parents, components[right])
                if left_root != right_root and similarity.holds(
                    shingle_sets[left], shingle_sets[right]
                ):
                    parents[right_root] = left_root
        yield {"node": list(parents), "neighbour": list(parents.values())}


def _join_and_partition_by_tile(
    members: DataFrame, nodes: DataFrame, hot_keys: HotKeys = HotKeys(None)
) -> DataFrame:
    # Force a sort-merge join: Spark estimates the tile members' size from before the explode and might broadcast them.
    return (
        hot_keys.join(members, nodes, "node", spread="tile", hint="merge")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _total_weight() -> Column:
    return F.sum(least(col("n_shingles") + NODE_WEIGHT, lit(BLOCK_WEIGHT))).alias(
        "weight"
    )


def _find_unresolved_buckets(
    members: DataFrame, attempt: int, store: Materializer
) -> DataFrame:
    """Return the members of buckets that span several components, joined with per-bucket statistics.

    These are the largest (``main``) component, a ``leader`` sampled from it, and block counts for that component and
    for the rest. A bucket that fits entirely in one block gets no separate blocks for its main component.
    """
    sampled_node = F.min(
        struct(xxhash64("node", lit(attempt)).alias("lot"), "node")
    ).alias("drawn")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"), _total_weight(), sampled_node
    )
    largest = F.min(struct(-col("nodes"), "drawn", "component", "weight")).alias(
        "largest"
    )
    buckets = component_stats.groupBy("bucket").agg(
        largest, F.sum("weight").alias("weight")
    )
    total_blocks = col("weight") / BLOCK_WEIGHT
    main_blocks = col("largest.weight") / BLOCK_WEIGHT
    bucket_stats = buckets.where(main_blocks < total_blocks).select(
        "bucket",
        col("largest.component").alias("main"),
        col("largest.drawn.node").alias("leader"),
        when(total_blocks > 1, ceil(main_blocks)).otherwise(0).alias("main_blocks"),
        ceil(total_blocks - main_blocks).alias("rest_blocks"),
    )
    return store(members.join(store(bucket_stats), "bucket"))


def _assign_leader_tiles(members: DataFrame, store: Materializer) -> DataFrame:
    """Build tiles that compare each node outside a main component with the leaders it shares the most buckets with."""
    follower_cols = ["node", "component", "n_shingles"]
    shared_counts = (
        members.where(col("component") != col("main"))
        .groupBy(*follower_cols, "leader", "main")
        .count()
    )
    leader_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "leader")
    )
    followers = shared_counts.withColumn("choice", leader_rank).where(
        col("choice") <= LEADERS_PER_NODE
    )
    leaders = store(
        followers.groupBy("leader", "main").agg(
            ceil(_total_weight() / BLOCK_WEIGHT).alias("blocks")
        )
    )

    def assign_tiles(
        df: DataFrame, block: Column, node_col: str, component_col: str, is_leader: bool
    ) -> DataFrame:
        tile_cols = xxhash64("leader", "block").alias("tile"), lit(0).alias("band")
        side_cols = lit(is_leader).alias("is_left"), lit(not is_leader).alias(
            "is_right"
        )
        id_cols = col(node_col).alias("node"), col(component_col).alias("component")
        return df.withColumn("block", block).select(*tile_cols, *id_cols, *side_cols)

    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    node_block = pmod(xxhash64("node"), col("blocks"))
    follower_tiles = assign_tiles(
        followers.join(leaders.drop("main"), "leader"),
        node_block,
        "node",
        "component",
        is_leader=False,
    )
    return assign_tiles(leaders, all_blocks, "leader", "main", is_leader=True).union(
        follower_tiles
    )


def _assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, self-pairs included, except within the main component."""
    rest_blocks = col("rest_blocks")
    main_blocks = col("main_blocks")
    node_hash = xxhash64("node")
    in_main = (col("component") == col("main")) & (main_blocks > 0)
    block = when(in_main, rest_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, rest_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, rest_blocks).otherwise(rest_blocks + main_blocks) - 1
    )
    return members.withColumns(
        {"block": block, "facing": explode(paired_blocks)}
    ).select(
        xxhash64("bucket", least("block", "facing"), greatest("block", "facing")).alias(
            "tile"
        ),
        "band",
        "node",
        "component",
        (col("block") <= col("facing")).alias("is_left"),
        (col("block") >= col("facing")).alias("is_right"),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.drop("component").join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_lsh_buckets(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of all multi-node buckets, each as its own component, with one ``leader`` per bucket."""
    banded = nodes.select(
        "node", "n_shingles", posexplode("bands").alias("band", "bucket")
    )
    leader = min_by("node", xxhash64("node")).alias("leader")
    buckets = store(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("nodes"), leader)
        .where(col("nodes") > 1)
    )
    return store(banded.join(buckets, "bucket")).withColumns(
        {"component": col("node"), "main": col("leader")}
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    members = _build_lsh_buckets(nodes, store)
    candidates = nodes.join(members.select("node").distinct(), "node", "semi")
    candidates = store(
        texts.join(candidates, "row_key").select("node", "bands", "odd", "text")
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return store(
            map_batches(
                tiles,
                partial(_verify_candidates, similarity=similarity),
                "node bigint, neighbour bigint",
            )
        )

    edges = []
    n_unresolved = math.inf
    is_skewed = col("rest_blocks") > 1
    for attempt in count(1):
        leader_tiles = _assign_leader_tiles(members, store)
        edges.append(
            verify_tiles(
                _join_and_partition_by_tile(
                    leader_tiles,
                    candidates,
                    HotKeys.of(leader_tiles.where("is_left"), "node"),
                )
            )
        )
        components = components_from_edges(reduce(DataFrame.union, edges))
        members = _find_unresolved_buckets(
            _with_component(members.select(MEMBER_COLUMNS), components), attempt, store
        )
        if (
            attempt == 1
            and (
                split_members := split_skewed_buckets(
                    members, is_skewed, candidates, similarity, store
                )
            )
            is not None
        ):
            members = _find_unresolved_buckets(split_members, attempt, store)
        n_unresolved, prev_unresolved = (
            members.where(is_skewed & (col("component") != col("main"))).count(),
            n_unresolved,
        )
        if not 0 < n_unresolved < SHRINKAGE_THRESHOLD * prev_unresolved:
            break

    all_pairs_tiles = _join_and_partition_by_tile(
        _assign_all_pairs_tiles(members), candidates.drop("text")
    )
    filtered = map_batches(
        all_pairs_tiles,
        partial(_filter_candidates, similarity=similarity),
        _TILE_MEMBER_SCHEMA,
    )
    return components_from_edges(
        reduce(
            DataFrame.union,
            edges,
            verify_tiles(_join_and_partition_by_tile(filtered, candidates)),
        )
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a ``row_key`` hash that identifies each distinct combination of id and text."""
    composite_key = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), xxhash64("text")
    )
    return docs.withColumn("row_key", unhex(md5(composite_key)))


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("doc_id"))
    return df.withColumn("copy", row_number).where(col("copy") == 1).drop("copy")


def _assign_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    spark = docs.sparkSession
    texts = _with_row_key(docs.select("doc_id", "text"))
    with interim_tables(spark) as store, releasing_shuffles(spark):
        sketches = map_batches(
            repartition_small_input(texts),
            partial(_compute_sketches, similarity=similarity),
            _SKETCH_SCHEMA,
        )
        sketches = store(sketches.withColumn("row", monotonically_increasing_id()))
        nodes = store(
            _deduplicate_by_key(
                sketches.where(col("n_shingles") > 0), "digest"
            ).withColumnRenamed("row", "node")
        )
        components = _find_components(
            nodes, _deduplicate_by_key(texts, "row_key"), similarity, store
        )

        digest_components = _with_component(nodes.select("digest", "node"), components)
        joined = sketches.drop("bands", "odd").join(digest_components, "digest", "left")
        labelled = store(joined.withColumn("component", coalesce("component", "row")))
        first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_key", "row")).alias(
            "first"
        )
        canonical = labelled.groupBy("component").agg(first_row)
        canonical = store(
            canonical.select("component", "first.doc_id", "first.row").toDF(
                "component", "component_id", "head"
            )
        )
        flagged = labelled.join(canonical, "component").withColumn(
            "kept", col("row") == col("head")
        )
        return materialize(
            flagged.select("doc_id", "n_shingles", "component_id", "kept", "row_key")
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag set on one row per group.

    A group is a connected component of similar texts, identified by its minimum ``doc_id``. Every edge is verified on
    the full shingle sets. Candidates are never capped, and the chance of missing an edge is at most a few in a million.

    A null, empty or whitespace-only text matches nothing, and long texts are not truncated. When rows tie for the
    minimum id, duplicate rows included, exactly one is kept. Null ids sort last, so a group's id is null only if all
    its ids are. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, similarity).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the kept row of each of the `near_duplicate_groups`, unchanged. Rows with equal id and text count as one."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    canonical = _assign_duplicate_groups(passthrough.rows, similarity).where("kept")
    return passthrough.restore(
        _deduplicate_by_key(_with_row_key(passthrough.rows), "row_key").join(
            canonical, "row_key", "semi"
        )
    )
