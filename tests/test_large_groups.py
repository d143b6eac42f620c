"""Compare large-group operators with plain Python results, using settings that force small groups to be split."""

import math
import random
import statistics
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from panelmill.operators import joins
from panelmill.operators.medians import exact_median
from panelmill.operators.ordered import number_rows, with_next_value
from panelmill.operators.ranking import rank_in_period, top_n_per_period
from tests.helpers import assert_rows_equal, get_physical_plan, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    years = [2020] * 6 + [2021, None]
    values = [0.0] * 30 + [float(value) for value in range(60)]
    return [(f"N{i}", rng.choice(years), rng.choice(values)) for i in range(3000)] + [
        ("Lone", 1900, 1.0)
    ]


@pytest.fixture
def panel(spark, rows):
    return table(spark, "name string, year int, value double", rows)


def rank_rows_by_year(rows):
    for year in {row[1] for row in rows}:
        yield sorted(
            (row for row in rows if row[1] == year), key=lambda row: (-row[2], row[0])
        )


def test_row_numbers_and_running_totals_continue_across_slices(panel, rows):
    expected = []
    for year_rows in rank_rows_by_year(rows):
        totals = list(accumulate(value for _, _, value in year_rows))
        expected += [
            (row[0], i + 1, len(year_rows), totals[i], totals[-1])
            for i, row in enumerate(year_rows)
        ]
    numbered_df = number_rows(
        panel, "year", [desc("value"), "name"], accumulate="value"
    )
    assert_rows_equal(
        numbered_df.select(
            "name", "position", "group_size", "running_total", "group_total"
        ),
        expected,
    )


@pytest.mark.parametrize("n", [0, 3, 1500])
def test_top_n_per_period_handles_small_and_large_n(panel, rows, n):
    expected = [
        (*row, i + 1)
        for year_rows in rank_rows_by_year(rows)
        for i, row in enumerate(year_rows[:n])
    ]
    assert_rows_equal(top_n_per_period(panel, "name", "year", "value", n), expected)


def test_ranking_puts_nan_first_and_breaks_ties_by_code_point(spark):
    ordered = [
        ("z", math.nan),
        ("y", math.inf),
        (None, 1.0),
        ("", 1.0),
        ("Z", 1.0),
        ("Ａ", 1.0),
        ("𝐀", 1.0),
        ("a", 0.0),
    ]
    panel_df = table(spark, "name string, value double", reversed(ordered)).withColumn(
        "year", lit(1)
    )
    expected = [(*row, 1, i + 1) for i, row in enumerate(ordered)]
    assert_rows_equal(rank_in_period(panel_df, "name", "year", "value"), expected)
    assert_rows_equal(
        top_n_per_period(panel_df, "name", "year", "value", 4), expected[:4]
    )


def test_with_next_value_crosses_slice_boundaries(spark):
    times = {"hot": range(0, 6000, 3), "cold": [5, 1], None: range(900), "lone": [7]}
    events_df = table(
        spark,
        "key string, time int",
        [(key, time) for key in times for time in times[key]],
    )
    expected = [
        (key, *pair) for key in times for pair in pairwise([*sorted(times[key]), None])
    ]
    assert_rows_equal(with_next_value(events_df, "key", "time", "next"), expected)


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "even": [rng.lognormvariate(0, 2) for _ in range(30_000)],
        "odd": [rng.gauss(0, 1) for _ in range(10_001)],
        "two halves": [0.0, 1000.0] * 10_000,
        "pair": [1.0, 4.0],
        None: [7.0],
    }
    values = [(name, value) for name in groups for value in [*groups[name], None]]
    medians_df = exact_median(
        table(spark, "name string, value double", values), "name", "value", "median"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(groups[name]) for name in groups
    }


@pytest.mark.parametrize("join", [joins.join_skewed, joins.join_summary])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_joins_do_not_drop_or_duplicate_rows(spark, panel, rows, join, how):
    labels = {2020: "hot", None: "undated", 1900: "cold", 1: "unused", 2: "unused"}
    joined_df = join(
        panel,
        table(spark, "year bigint, label string", labels.items()),
        "year",
        "name",
        how,
    )
    assert_rows_equal(
        joined_df,
        [
            (*row, labels.get(row[1]))
            for row in rows
            if how == "left" or row[1] in labels
        ],
    )


def test_join_skewed_distributes_hot_key_across_partitions(spark, panel):
    joined_df = joins.join_skewed(
        panel, table(spark, "year int", [(2020,)]), "year", spread="name"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_small_summary_is_joined_without_shuffle(spark, panel):
    joined_df = joins.join_summary(
        panel,
        table(spark, "year int, label string", [(2020, "hot")]),
        "year",
        spread="name",
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_summary_over_byte_limit_is_not_collected_or_broadcast(
    spark, panel, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    summary_df = table(
        spark,
        "year int, label string",
        [(year, "x" * 2000) for year in (1900, 2020, 2021)],
    )
    joined_df = joins.join_summary(panel, summary_df, "year", spread="name")
    assert joins._bounded_head(summary_df).count() == 1
    assert (
        "hashpartitioning" in get_physical_plan(joined_df)
        and joined_df.count() == panel.dropna().count()
    )
