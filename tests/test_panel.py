"""Test the pipeline from a dirty CSV file to the gold tables against manually calculated results."""

import math
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql.functions import assert_true, col

from panelmill import PanelSpec, StepFailed
from panelmill.accounts import FARM_OUTPUT, select_valid_amounts
from panelmill.operators.cleanse import build_silver, rename_columns
from panelmill.operators.totals import consolidate_panel
from panelmill.plans import deliveries, gold, steps
from panelmill.sources import files
from panelmill.sources.lake import load, overwrite_table, read_table
from tests.dirty_file import DIRTY_CSV, EXPECTED_SILVER
from tests.helpers import assert_rows_equal, get_physical_plan, table


@pytest.fixture
def raw_file(tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text(DIRTY_CSV, encoding="utf-8")
    return path


@pytest.fixture
def silver(spark):
    return table(spark, "municipio string, ano int, pib double", EXPECTED_SILVER)


def test_build_gold_returns_expected_tables(silver):
    tables = gold.build_gold(silver, FARM_OUTPUT, n=2)
    assert_rows_equal(tables["pib_por_municipio"], EXPECTED_SILVER)
    assert tables["pib_total_por_ano"].collect() == [
        (None, 5.0),
        (2010, 150.0),
        (2011, 617.0),
        (2013, 150.0),
    ]
    assert_rows_equal(
        tables["top_municipios_por_ano"],
        [
            ("UNAÍ", None, 5.0, 1),
            ("SÃO LUÍS", 2010, 150.0, 1),
            ("ÓLEO", 2010, 0.0, 2),
            ("SÃO LUÍS", 2011, 300.0, 1),
            ("ÓLEO", 2011, 300.0, 2),
            ("SÃO LUÍS", 2013, 150.0, 1),
        ],
    )
    assert_rows_equal(
        tables["crescimento_pib"],
        [
            ("SÃO LUÍS", 2011, 300.0, 150.0, 100.0),
            ("SÃO LUÍS", 2013, 150.0, 300.0, -50.0),
            ("ÓLEO", 2011, 300.0, 0.0, None),
        ],
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_write_gold_overwrites_tables_with_expected_columns(
    spark, silver, tmp_path, table_format
):
    gold.write_gold(silver, str(tmp_path), FARM_OUTPUT, table_format)
    gold.write_gold(silver.union(silver), str(tmp_path), FARM_OUTPUT, table_format)
    tables = {
        name: read_table(spark, str(tmp_path), name, table_format)
        for name in FARM_OUTPUT.gold_tables
    }
    assert {name: df.columns for name, df in tables.items()} == {
        "crescimento_pib": [
            "municipio",
            "ano",
            "pib_municipio",
            "pib_ano_anterior",
            "crescimento_percentual",
        ],
        "pib_por_municipio": ["municipio", "ano", "pib_municipio"],
        "pib_total_por_ano": ["ano", "pib_total_brasil"],
        "top_municipios_por_ano": ["municipio", "ano", "pib_municipio", "rank"],
    }
    assert_rows_equal(
        tables["pib_por_municipio"],
        [(name, year, 2 * value) for name, year, value in EXPECTED_SILVER],
    )


def test_failed_gold_write_reports_table_and_aborts_job(silver, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(StepFailed, match="writing file/totals"):
        gold.write_gold(
            silver, str(tmp_path), replace(FARM_OUTPUT, period_table="file/totals")
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "file",
        "pib_por_municipio",
    ]


def test_failed_write_preserves_previous_version_until_rerun(spark, silver, tmp_path):
    def fail_top_table(name, df):
        return (
            df.where(assert_true(col("pib_municipio") < 1).isNull())
            if name == FARM_OUTPUT.top_table
            else df
        )

    def assert_table_versions(*panels):
        for name, panel in zip(
            gold.build_gold(silver, FARM_OUTPUT), panels, strict=True
        ):
            assert_rows_equal(
                spark.read.parquet(str(tmp_path / name)),
                gold.build_gold(panel, FARM_OUTPUT)[name].collect(),
            )

    doubled_df = silver.union(silver)
    gold.write_gold(silver, str(tmp_path), FARM_OUTPUT)
    with pytest.raises(StepFailed, match="writing top_municipios_por_ano"):
        gold.write_gold(doubled_df, str(tmp_path), FARM_OUTPUT, guard=fail_top_table)
    assert_table_versions(doubled_df, doubled_df, silver, silver)
    gold.write_gold(doubled_df, str(tmp_path), FARM_OUTPUT)
    assert_table_versions(doubled_df, doubled_df, doubled_df, doubled_df)


@pytest.mark.parametrize(
    "failing_moves", [{1}, {2}, {2, 3}], ids=["retiring", "publishing", "undoing too"]
)
def test_table_stays_readable_when_version_swap_fails(
    spark, tmp_path, monkeypatch, failing_moves
):
    original_move, call_counter = files.move, count(1)

    def flaky_move(*args):
        if next(call_counter) in failing_moves:
            raise ConnectionError
        original_move(*args)

    for size in (1, 2):
        overwrite_table(spark.range(size), str(tmp_path), "numbers")
    monkeypatch.setattr(files, "move", flaky_move)
    with pytest.raises(ConnectionError):
        overwrite_table(spark.range(3), str(tmp_path), "numbers")
    assert read_table(spark, str(tmp_path), "numbers").count() == 2
    assert overwrite_table(spark.range(3), str(tmp_path), "numbers").count() == 3


def test_panel_spec_supports_custom_columns_and_composite_key(spark):
    sources = {
        "no._of_shop": "shop",
        "chain": "chain",
        "week": "period",
        "sales": "value",
    }
    spec = PanelSpec(sources, entity=("chain", "shop"))
    schema = "`No. of shop` string, Chain string, Week int, Sales double, Value string"
    silver_df = build_silver(
        table(spark, schema, [("1", "x", 1, 2.0, "?"), ("1", "X", 2, 3.0, "?")]), spec
    )
    assert_rows_equal(
        gold.build_gold(silver_df, spec)["entity_growth"],
        [("X", "1", 2, 3.0, 2.0, 50.0)],
    )


def test_panel_spec_requires_source_for_every_column():
    with pytest.raises(ValueError, match="value"):
        PanelSpec({"name": "entity", "year": "period"})


def test_decimal_sums_are_exact_and_preserve_out_of_range_values(spark):
    rows = [("A", 1, 0.1)] * 3 + [
        ("B", 1, 1.0),
        ("B", 1, math.inf),
        ("C", 1, 1e300),
        ("D", 1, None),
    ]
    panel_df = table(spark, "name string, year int, value double", rows)
    sums_df = consolidate_panel(panel_df, "name", "year", "value", decimals=3)
    assert sorted(sums_df.collect()) == [
        ("A", 1, 0.3),
        ("B", 1, math.inf),
        ("C", 1, 1e300),
        ("D", 1, None),
    ]


def test_rename_columns_ignores_missing_columns(silver):
    assert rename_columns(
        silver, {"ano": "pib", "pib": "ano", "absent": "x"}
    ).columns == ["municipio", "pib", "ano"]


@pytest.mark.parametrize(
    "job", [gold.national_totals_by_year, steps.silver_in_year_order]
)
def test_rows_are_sorted_by_year_nulls_first(spark, sample_dir, job):
    years = [row.ano for row in job(spark, sample_dir).collect()]
    assert years[0] is None
    assert years == sorted(years, key=lambda year: year or 0)


def test_silver_reads_three_columns_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(steps.farm_panel(spark, sample_dir))
    assert (
        "ReadSchema: struct<ano:string,nome_do_municipio:string,vab_agropecuaria:string>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_year_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    amounts_df = select_valid_amounts(
        load(spark, sample_dir, "bronze_accounts"), {"pib": "pib_total"}, years=[2021]
    )
    assert "StringContains(ano,2021)" in get_physical_plan(amounts_df)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(gold.top_municipalities_by_year(spark, sample_dir))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle


def test_gdp_top_ranks_uses_window_group_limit(spark, sample_dir):
    assert "WindowGroupLimit" in get_physical_plan(
        steps.gdp_top_ranks(spark, sample_dir)
    )


def test_header_extraction_avoids_sort(spark, sample_dir):
    plan = get_physical_plan(deliveries.csv_header_normalization(spark, sample_dir))
    assert "line_text" in plan and "Sort" not in plan
