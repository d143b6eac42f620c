"""Compare municipalities by sector mix: the four sectors' shares of value added in one year."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, lit, struct

from panelmill.accounts import SECTOR_COLUMNS, filter_registered
from panelmill.errors import log
from panelmill.functions.numbers import is_finite
from panelmill.operators.neighbours import AXES, nearest_neighbours
from panelmill.reports.sectors import aggregate_by_sector
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

SHARE_COLUMNS = [f"share_{sector}" for sector in SECTOR_COLUMNS]


def build_sector_profiles(
    bronze: DataFrame, municipalities: DataFrame, year: int
) -> DataFrame:
    """Compute `SHARE_COLUMNS` for each registered municipality with value added in ``year``, materialized for reuse."""
    totals = filter_registered(
        aggregate_by_sector(bronze, [year]), municipalities
    ).where(is_finite(col("value_added")))
    shares = [
        (col(sector) / col("value_added")).alias(share)
        for sector, share in zip(SECTOR_COLUMNS, SHARE_COLUMNS)
    ]
    return materialize(totals.select("municipio_id", *shares))


def _load_profiles(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return build_sector_profiles(
        load(spark, data_dir, "bronze_accounts"),
        load(spark, data_dir, "municipalities"),
        year,
    )


def find_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each profile's exact ``k`` nearest neighbours by Euclidean distance, breaking ties by id."""
    # The four shares sum to 1, so adding the first to each of the others maps them to 3D and preserves distances.
    first_share, *other_shares = map(col, SHARE_COLUMNS)
    points = profiles.select(
        "municipio_id", *[first_share + share for share in other_shares]
    ).toDF("id", *AXES)
    return nearest_neighbours(points, k).toDF(
        "municipio_id", "peer_no", "peer_id", "distance"
    )


def peer_municipalities(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Return each municipality's five closest peers by sector mix, for benchmarking."""
    return find_peers(_load_profiles(spark, data_dir, year))


def _nearest_centre(centroids: list[np.ndarray]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``cluster_no``."""
    candidates = []
    for cluster_no, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({share} - {float(value)!r}d, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(
                expr(distance).alias("distance"), lit(cluster_no).alias("cluster_no")
            )
        )
    return array_min(array(*candidates))


def _fill_empty_clusters(
    profiles: DataFrame, centroids: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Reseed each cluster that k-means left empty with the profile farthest from its nearest centroid."""
    while True:
        assignments = profiles.select(
            array(*SHARE_COLUMNS).alias("shares"),
            _nearest_centre(centroids).alias("nearest"),
        )
        farthest_point = F.max(struct("nearest.distance", "shares"))
        clusters = sorted(
            assignments.groupBy("nearest.cluster_no").agg(farthest_point).take(k)
        )
        centroids = [centroids[cluster_no] for cluster_no, _ in clusters]
        distance, shares = max(farthest for _, farthest in clusters)
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(np.array(shares))


def cluster_profiles(
    profiles: DataFrame, k: int = 5, seed: int = 1, max_iterations: int = 50
) -> DataFrame:
    """Add ``cluster_no`` using k-means. Clusters are numbered from 0 in descending order of agricultural share."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    vectors = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        profiles
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iterations, tol=1e-3).fit(vectors)
    if model.summary.numIter == max_iterations:
        log.warning(
            "k-means used all of its %d passes, and its centres may not have settled",
            max_iterations,
        )
    centroids = sorted(
        _fill_empty_clusters(profiles, model.clusterCenters(), k),
        key=tuple,
        reverse=True,
    )
    return profiles.withColumn("cluster_no", _nearest_centre(centroids)["cluster_no"])


def sector_profile_clusters(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Group the municipalities into five clusters by sector mix."""
    return cluster_profiles(_load_profiles(spark, data_dir, year))
