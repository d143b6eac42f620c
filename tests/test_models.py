"""Validate the models against brute-force results or by their accuracy on a holdout year."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct

from panelmill.models import outlook, profiles, regressions
from panelmill.sources.lake import load
from panelmill.sql import OBSERVATIONS, SECTOR_NAMES, VALID_AMOUNTS
from tests.helpers import assert_matches_sql, assert_rows_equal, open_duckdb, table

PANEL_SCHEMA = "municipio string, ano int, pib double"
PROFILE_SCHEMA = "municipio_id bigint, " + ", ".join(
    f"{share} double" for share in profiles.SHARE_COLUMNS
)

BASE_YEAR_SQL = f"""
SELECT b.municipio, b.pib AS pib_2020, a.pib AS pib_2021
FROM ({OBSERVATIONS}) b LEFT JOIN ({OBSERVATIONS}) a ON a.municipio = b.municipio AND a.ano = 2021
WHERE b.ano = 2020 AND b.pib > 0"""

PROFILES_SQL = f"""
SELECT municipio_id, {", ".join(f"coalesce({sector}, 0) / total AS share_{sector}" for sector in SECTOR_NAMES)}
FROM (SELECT municipio_id, {", ".join(f"sum({sector}) AS {sector}" for sector in SECTOR_NAMES)},
             sum(list_sum([{", ".join(SECTOR_NAMES)}])) AS total
      FROM ({VALID_AMOUNTS}) JOIN municipalities USING (municipio_id) WHERE ano = 2021 GROUP BY municipio_id)
WHERE total > 0"""


def test_fixed_effects_match_dense_least_squares(spark):
    rng = random.Random(1)
    periods = {
        f"N{i}": rng.sample(range(2010, 2016), rng.randint(1, 5)) for i in range(25)
    }
    periods |= {"Apart": [1990, 1992], "Also apart": [1992, 1995], "Alone": [1900]}
    rows = [
        (name, year, rng.lognormvariate(5, 1))
        for name in periods
        for year in periods[name]
    ]
    free_years = sorted({year for _, year, _ in rows} - {2010, 1990, 1900})
    design = np.array(
        [
            [column in (name, year) for column in [*periods, *free_years]]
            for name, year, _ in rows
        ],
        float,
    )
    solution, *_ = np.linalg.lstsq(design, np.log([value for _, _, value in rows]))
    effect = dict.fromkeys([2010, 1990, 1900], 1.0) | dict(
        zip([*periods, *free_years], np.exp(solution).tolist())
    )

    invalid_rows = [
        ("N0", 2030, 0.0),
        (None, 2010, 1.0),
        ("N0", None, 1.0),
        ("N0", 2031, np.inf),
    ]
    fitted_df = regressions.fit_fixed_effects(
        table(spark, PANEL_SCHEMA, rows + invalid_rows)
    )
    assert_rows_equal(
        fitted_df,
        [
            (n, y, effect[n], effect[y], value / effect[n] / effect[y])
            for n, y, value in rows
        ],
    )


def test_fixed_effect_log_residuals_sum_to_zero_per_entity_and_year(spark, data_dir):
    fitted_pdf = regressions.panel_fixed_effects(spark, data_dir).toPandas()
    for key in ("municipio", "ano"):
        assert (
            np.log(fitted_pdf.residual_ratio).groupby(fitted_pdf[key]).sum().abs().max()
            < 1e-8
        )


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    pdf = outlook.next_year_forecast(spark, sample_dir).where("pib_2021 > 0").toPandas()
    error, naive_error = (
        np.abs(np.log(pdf[column] / pdf.pib_2021)).mean()
        for column in ("forecast", "pib_2020")
    )
    assert error <= 0.85 * naive_error
    assert (
        0.75 <= pdf.pib_2021.between(pdf.forecast_low, pdf.forecast_high).mean() <= 0.85
    )


def test_new_entities_do_not_change_existing_forecasts(spark, odd_dir):
    silver_df = load(spark, odd_dir, "silver_panel")
    extended_df = silver_df.union(
        table(spark, PANEL_SCHEMA, [(f"New {i}", 2020, 1e-3) for i in range(500)])
    )
    forecasts_df = outlook.forecast_next_year(extended_df, 2020).where(
        ~col("municipio").startswith("New ")
    )
    assert_rows_equal(
        forecasts_df, outlook.forecast_next_year(silver_df, 2020).collect()
    )


def test_decline_risk_meets_minimum_auc(spark, sample_dir):
    pdf = outlook.decline_risk(spark, sample_dir).dropna().toPandas()
    score_diffs = np.subtract.outer(
        pdf.risk[pdf.declined].to_numpy(), pdf.risk[~pdf.declined].to_numpy()
    )
    assert (np.sign(score_diffs).mean() + 1) / 2 >= 0.7


def test_predictions_are_valid_for_edge_case_series(spark, odd_dir):
    forecasts_df = outlook.next_year_forecast(spark, odd_dir)
    risks_df = outlook.decline_risk(spark, odd_dir)
    assert_matches_sql(
        forecasts_df.select("municipio", "pib_2020", "pib_2021"), BASE_YEAR_SQL, odd_dir
    )
    assert all(
        0 < row.forecast_low <= row.forecast <= row.forecast_high < np.inf
        for row in forecasts_df.collect()
    )
    outcomes_sql = (
        f"SELECT municipio, pib_2021 < pib_2020 AS declined FROM ({BASE_YEAR_SQL})"
    )
    assert_matches_sql(risks_df.drop("risk"), outcomes_sql, odd_dir)
    assert all(0 <= row.risk <= 1 for row in risks_df.collect())


@pytest.mark.parametrize(
    "model", [outlook.forecast_next_year, outlook.estimate_decline_risk]
)
def test_future_data_does_not_leak_into_predictions(spark, odd_dir, model):
    silver_df = load(spark, odd_dir, "silver_panel")
    past_df, full_df = (
        model(df, 2020).drop("pib_2021", "declined")
        for df in (silver_df.where("ano <= 2020"), silver_df)
    )
    assert_rows_equal(full_df, past_df.collect())


def test_predictions_fall_back_to_defaults_without_history(spark):
    silver_df = table(spark, PANEL_SCHEMA, [("A", 2020, 5.0)])
    assert_rows_equal(
        outlook.forecast_next_year(silver_df, 2020), [("A", 5.0, None, 5.0, 5.0, 5.0)]
    )
    assert_rows_equal(
        outlook.estimate_decline_risk(silver_df, 2020), [("A", 0.5, None)]
    )


@pytest.mark.parametrize(
    "model", [outlook.forecast_next_year, outlook.estimate_decline_risk]
)
def test_fit_is_consistent_across_training_set_sizes(spark, model):
    def predict(num_examples):
        # Output alternates from year to year, so a high value predicts a decline.
        history = [
            ("Past", 1980 + step, 130.0 if step % 2 else 100.0)
            for step in range(num_examples + 1)
        ]
        recent = [
            ("High", 2018, 100.0),
            ("High", 2020, 130.0),
            ("Low", 2018, 169.0),
            ("Low", 2020, 130.0),
        ]
        df = (
            model(table(spark, PANEL_SCHEMA, history + recent), 2020)
            .drop("pib_2020", "pib_2021")
            .orderBy("municipio")
        )
        return [row[1] for row in df.collect()]

    preds_29, preds_31 = predict(29), predict(31)
    assert (
        preds_29 == pytest.approx(preds_31, rel=0.02, abs=0.01)
        and preds_29 != preds_31
        and preds_29[0] != preds_29[1]
    )


def assert_nearest_neighbors(peers_df, rows):
    ids = np.array([row[0] for row in rows])
    shares = np.array([row[1:] for row in rows])
    peers_by_id = {id_: [] for id_ in ids.tolist()}
    for peer in sorted(peers_df.collect()):
        peers_by_id[peer.municipio_id].append(peer)
    for id_, profile in zip(peers_by_id, shares):
        distances = dict(
            zip(
                ids[ids != id_].tolist(),
                np.linalg.norm(shares[ids != id_] - profile, axis=1),
            )
        )
        peers, expected_distances = peers_by_id[id_], sorted(distances.values())[:5]
        assert [peer.peer_no for peer in peers] == list(
            range(1, len(expected_distances) + 1)
        )
        assert [peer.distance for peer in peers] == pytest.approx(
            expected_distances, abs=1e-11, rel=0
        )
        assert [distances.pop(peer.peer_id) for peer in peers] == pytest.approx(
            expected_distances, abs=1e-11, rel=0
        )
        assert peers == sorted(peers, key=lambda peer: (peer.distance, peer.peer_id))


def test_peers_match_brute_force_nearest_neighbors(spark, data_dir):
    with open_duckdb(data_dir) as connection:
        assert_nearest_neighbors(
            profiles.peer_municipalities(spark, data_dir),
            connection.sql(PROFILES_SQL).fetchall(),
        )


def test_find_peers_handles_duplicates_dense_clusters_and_outliers(spark, as_if_large):
    rng = np.random.default_rng(4)
    cluster = 0.25 + rng.normal(0, 1e-9, (150, 4))
    shares = np.vstack(
        [
            np.tile([1.0, 0, 0, 0], (200, 1)),
            cluster,
            rng.dirichlet([9, 9, 3, 1], 200),
            np.eye(4)[1:],
        ]
    )
    rows = [(id_, *map(float, row / row.sum())) for id_, row in enumerate(shares)]
    peers_df = profiles.find_peers(table(spark, PROFILE_SCHEMA, rows))
    assert_nearest_neighbors(peers_df, rows)
    assert_rows_equal(
        peers_df.where("municipio_id = 2").select("peer_id"),
        [(0,), (1,), (3,), (4,), (5,)],
    )


@pytest.mark.parametrize("count", [1, 3])
def test_find_peers_returns_all_other_municipalities_for_small_input(spark, count):
    rows = [(id_, *row) for id_, row in enumerate(np.eye(4)[:count].tolist())]
    assert_nearest_neighbors(
        profiles.find_peers(table(spark, PROFILE_SCHEMA, rows)), rows
    )


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clustered_df = profiles.sector_profile_clusters(spark, sample_dir)
    assert_matches_sql(clustered_df.drop("cluster_no"), PROFILES_SQL, sample_dir)
    pdf = clustered_df.toPandas()
    shares = pdf[profiles.SHARE_COLUMNS].to_numpy()
    centroids = pdf.groupby("cluster_no")[profiles.SHARE_COLUMNS].mean()
    squared_distances = ((shares[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[pdf.index, pdf.cluster_no].sum()
        <= 0.4 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.95


@pytest.mark.parametrize("different", [1, 5])
def test_rare_profiles_form_separate_clusters(spark, different):
    shares = [(1.0, 0.0, 0.0, 0.0)] * 300 + [
        (1 - step * 1e-7, step * 1e-7, 0.0, 0.0) for step in range(1, different)
    ]
    df = profiles.cluster_profiles(
        table(spark, PROFILE_SCHEMA, [(id_, *row) for id_, row in enumerate(shares)])
    )
    distinct_counts_df = df.groupBy("cluster_no").agg(
        count_distinct(*profiles.SHARE_COLUMNS)
    )
    assert_rows_equal(
        distinct_counts_df, [(cluster_no, 1) for cluster_no in range(different)]
    )


@pytest.mark.parametrize(
    "job",
    [
        regressions.panel_fixed_effects,
        outlook.next_year_forecast,
        outlook.decline_risk,
        profiles.peer_municipalities,
        profiles.sector_profile_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
