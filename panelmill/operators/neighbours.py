"""Exact k-nearest-neighbour search for points in the unit cube, without comparing all pairs.

1. Points with the same coordinates are deduplicated into one site, so duplicates add no search cost.
2. Sites are sorted along a Z-order curve. The distance to the k-th nearest of a site's neighbours on the curve gives
   a search radius that is guaranteed to contain k other sites and is rarely much larger than needed.
3. Each site searches that radius on a grid with cells of similar width. Dense and sparse regions therefore use
   different grids, and a site is a candidate in only a bounded number of searches per grid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lead,
    lit,
    log2,
    posexplode,
    rint,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelmill.operators.joins import HotKeys, join_skewed
from panelmill.sources.scratch import materialize

AXES = ("x", "y", "z")

# Coordinates are quantized to integers of this many bits; points closer than about 1e-12 may share a site.
BITS = 40
CURVE_NEIGHBOURS = 10


def _top_n_per_site(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Collect each site's top ``n`` rows into the sorted array ``first``. Spark drops the rest before the shuffle.

    The hash is the leading sort key because numbers sort much faster than structs.
    """
    group_cols = [xxhash64("site").alias("site_hash"), "site"]
    ranked = df.select(*group_cols, *order_by).withColumn(
        "place",
        row_number().over(Window.partitionBy("site_hash", "site").orderBy(*order_by)),
    )
    top_n = ranked.where(col("place") <= n).groupBy("site_hash", "site")
    return top_n.agg(sort_array(collect_list(struct(*order_by))).alias("first")).drop(
        "site_hash"
    )


def _distance_to(other: str) -> Column:
    squared_diffs = [
        f"double(site.{axis} - {other}.{axis}) * (site.{axis} - {other}.{axis})"
        for axis in AXES
    ]
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def _with_z_order(sites: DataFrame) -> DataFrame:
    """Return each site with its Z-order index, split into a high word ``coarse`` and a low word ``fine``.

    Parsing binary digits as octal places them at every third bit, leaving room to interleave the other two axes.
    """

    def interleave_bits(extract_op: str) -> Column:
        terms = [
            f"bigint(conv(bin(site.{axis} {extract_op}), 8, 10)) * {2**shift}"
            for shift, axis in enumerate(AXES)
        ]
        return expr(" + ".join(terms))

    base = 2 ** (BITS // 2)
    return sites.select(
        "site",
        interleave_bits(f"div {base}").alias("coarse"),
        interleave_bits(f"& {base - 1}").alias("fine"),
    )


def _with_search_radius(sites: DataFrame, k: int) -> DataFrame:
    """Return each site with a ``radius`` covering k other sites (or the whole cube) and its grid cell ``width``."""
    partitioned = (
        _with_z_order(sites)
        .repartitionByRange("coarse", "fine")
        .withColumn("slice", spark_partition_id())
    )
    max_offset = max(CURVE_NEIGHBOURS, k)
    window = Window.partitionBy("slice").orderBy("coarse", "fine")
    offsets = [offset for offset in range(-max_offset, max_offset + 1) if offset]
    neighbours = {
        f"companion_{offset + max_offset}": lead("site", offset).over(window)
        for offset in offsets
    }
    distances = array(
        *[coalesce(_distance_to(name), lit(2.0 ** (BITS + 1))) for name in neighbours]
    )
    radii = partitioned.withColumns(neighbours).select(
        "site", sort_array(distances)[k - 1].alias("radius")
    )
    return materialize(radii.withColumn("width", F.pow(2.0, ceil(log2("radius")))))


def _find_sites_within_radius(sites: DataFrame, radii: DataFrame) -> DataFrame:
    """Pair each site with the ``ids`` and distance (``gap``) of every site within its radius, including itself."""
    radius, width = col("radius"), col("width")
    queries = radii
    for axis in AXES:
        coord = col(f"site.{axis}")
        cells = sequence(
            floor((coord - radius) / width), floor((coord + radius) / width)
        )
        queries = queries.withColumn(axis, explode(cells))

    # Widths are powers of two, so there is at most one grid per bit.
    widths = [row.width for row in radii.select("width").distinct().take(BITS + 2)]
    replicated = sites.toDF("other", "ids").withColumn(
        "width", explode(lit(widths).cast("array<double>"))
    )
    indexed = replicated.withColumns(
        {axis: floor(col(f"other.{axis}") / width) for axis in AXES}
    )
    indexed, queries = (
        df.withColumn("cell_hash", xxhash64(width, *AXES)) for df in (indexed, queries)
    )
    join_keys = ["cell_hash", "width", *AXES]
    # Force a sort-merge join: Spark estimates both sides at their pre-explode size and would broadcast too much data.
    candidates = HotKeys.of(indexed, join_keys).join(
        indexed, queries, join_keys, spread="other", hint="merge"
    )
    return candidates.withColumn("gap", _distance_to("other")).where(
        col("gap") <= radius
    )


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the k nearest neighbours of each point, or all other points if there are fewer than k.

    ``points`` must have an ``id`` and coordinates ``x``, ``y`` and ``z`` in [0, 1]. The result has ``id``,
    ``place`` (the 1-based rank), ``neighbour`` and ``distance``. Ties go to the smaller id.
    """
    site = struct(
        *[rint(col(axis) * 2.0**BITS).cast("bigint").alias(axis) for axis in AXES]
    )
    quantized = points.select("id", site.alias("site"))
    # Only a site's k + 1 smallest ids can be among any point's k nearest neighbours.
    sites = materialize(
        _top_n_per_site(quantized, ["id"], k + 1).select(
            "site", col("first.id").alias("ids")
        )
    )

    candidates = _find_sites_within_radius(
        sites, _with_search_radius(sites, k)
    ).withColumn("neighbour", explode("ids"))
    nearest = _top_n_per_site(candidates, ["gap", "neighbour"], k + 1)
    neighbours = F.slice(
        F.filter("first", lambda entry: entry["neighbour"] != col("id")), 1, k
    )
    exploded = join_skewed(quantized, nearest, "site", spread="id").select(
        "id", posexplode(neighbours)
    )
    return exploded.select(
        "id",
        (col("pos") + 1).alias("place"),
        "col.neighbour",
        (col("col.gap") / 2.0**BITS).alias("distance"),
    )
