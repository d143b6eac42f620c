import bisect
import csv
import random
from collections import Counter, defaultdict
from string import ascii_uppercase

import pytest
from pyspark.sql.functions import col, desc

from panelmill import CheckFailed
from panelmill.accounts import BRONZE_FARM_OUTPUT, FARM_OUTPUT
from panelmill.operators.cleanse import build_silver
from panelmill.plans.deliveries import (
    convert_semicolon_files,
    csv_semicolon_recovery,
    ingest_deliveries,
)
from panelmill.plans.gold import build_gold
from panelmill.plans.marts import check_referential_integrity
from panelmill.quality.columns import (
    approx_distinct_municipalities,
    find_frequent_values,
    frequent_raw_values,
)
from panelmill.quality.layers import reconcile_layers
from panelmill.quality.names import resolve_names
from panelmill.quality.rows import write_deduplicated_accounts, validate_rows
from panelmill.quality.sql import TEXT_COLUMNS
from panelmill.reports.distribution import approx_value_quantiles
from panelmill.sources.lake import load
from panelmill.sql import OBSERVATIONS, clean_name_sql, parse_year_sql
from tests import odd_tables
from tests.helpers import assert_rows_equal, open_duckdb, get_shuffle_row_counts, table


def query_duckdb(data_dir, query):
    with open_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_frequent_items(frequent_items, exact_counts, row_count, min_support):
    estimates = {
        (column, value): estimate for column, value, estimate in frequent_items
    }
    assert len(estimates) == len(frequent_items)
    assert {
        item for item, count in exact_counts.items() if count >= min_support * row_count
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= min_support / 2 * row_count
        assert abs(estimate - exact_counts[item]) <= min_support / 2 * row_count


def test_frequent_values_are_within_error_bounds(spark, data_dir):
    rows = query_duckdb(
        data_dir, f"SELECT {', '.join(TEXT_COLUMNS)} FROM bronze_accounts"
    )
    exact_counts = Counter(
        item for row in rows for item in zip(TEXT_COLUMNS, row) if item[1] is not None
    )
    assert_frequent_items(
        frequent_raw_values(spark, data_dir).collect(), exact_counts, len(rows), 0.001
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        ["hot"] * 20_000
        + [f"edge {n % 20}" for n in range(12_000)]
        + [f"low {n % 20}" for n in range(5_980)]
    )
    values += [str(n) for n in range(60_000 - len(values))]
    frequent_items = find_frequent_values(
        table(spark, "text string", [(value,) for value in values]), share=0.01
    ).collect()
    assert_frequent_items(
        frequent_items, Counter(("text", value) for value in values), len(values), 0.01
    )


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    cleaned_sql = f"SELECT {clean_name_sql('uf')}, {parse_year_sql('ano')}, {clean_name_sql('nome_do_municipio')} AS name FROM bronze_accounts"
    groups = defaultdict(list)
    for state, year, name in query_duckdb(
        data_dir, f"{cleaned_sql} WHERE name IS NOT NULL"
    ):
        for group in [
            ("state_year", state, year),
            ("state", state, None),
            ("year", None, year),
            ("all", None, None),
        ]:
            groups[group].append(name)
    estimates = approx_distinct_municipalities(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in estimates],
        [(*group, len(names)) for group, names in groups.items()],
    )
    for row in estimates:
        assert row.name_estimate == pytest.approx(
            len(set(groups[row[:3]])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_error_bounds(spark, data_dir):
    values_by_year = dict(
        query_duckdb(
            data_dir,
            f"SELECT ano, list(pib ORDER BY pib) FROM ({OBSERVATIONS}) GROUP BY ano",
        )
    )
    estimates = approx_value_quantiles(spark, data_dir).collect()
    percentiles = (1, 10, 25, 50, 75, 90, 99)
    assert_rows_equal(
        [row[:3] for row in estimates],
        [
            (year, p, len(values_by_year[year]))
            for year in values_by_year
            for p in percentiles
        ],
    )
    for year, percentile, count, estimate in estimates:
        min_rank = bisect.bisect_left(values_by_year[year], estimate) + 1
        max_rank = bisect.bisect_right(values_by_year[year], estimate)
        tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance
        )


def test_edit_distance_counts_unicode_code_points(spark):
    reference_rows = [
        (1, "Søby", "AA"),
        (2, "Saby", "AA"),
        (3, "Søby", "BB"),
        (4, "𝐀bba", "AA"),
        (5, "Saby", "AA"),
    ]
    expected = {
        "søby": (1, 0, 1),
        "Suby": (1, 1, 3),
        "bba": (4, 1, 1),
        "𝐀bbba": (4, 1, 1),
        "Sbøy": (None, None, 0),
    }
    expected["Saby " * 50_000] = (None, None, 0)
    resolved_df = resolve_names(
        table(
            spark,
            "uf string, nome_do_municipio string",
            [("aa ", name) for name in expected],
        ),
        table(spark, "municipio_id bigint, nome string, uf string", reference_rows),
    )
    assert_rows_equal(
        resolved_df, [("aa ", name, *match) for name, match in expected.items()]
    )


def resolve(spark, input_rows, reference_rows):
    return resolve_names(
        table(spark, "uf string, nome_do_municipio string", input_rows),
        table(spark, "municipio_id bigint, nome string, uf string", reference_rows),
    )


def test_fuzzy_match_finds_single_edit_at_any_position_and_name_length(
    spark, as_if_large
):
    # The names and typos are synthetic. Each typo is isolated in its own state.
    pairs = [
        (name, name[:position] + inserted + name[position + num_deleted :])
        for name in [ascii_uppercase[:length] for length in range(14)]
        for inserted, num_deleted in [("Z", 0), ("Z", 1), ("", 1)]
        for position in range(len(name) + 1 - num_deleted)
    ]
    input_rows = [(f"S{i}", misspelled) for i, (_, misspelled) in enumerate(pairs)]
    reference_rows = [(i, name, f"S{i}") for i, (name, _) in enumerate(pairs)]
    assert_rows_equal(
        resolve(spark, input_rows, reference_rows),
        [(*row, i, 1, 1) for i, row in enumerate(input_rows)],
    )


def test_name_resolution_handles_null_blank_and_duplicate_names(spark):
    # The names and typos are synthetic.
    reference_rows = [
        (1, "Una", "AA"),
        (1, "Una", "AA"),
        (2, "Oooooo", "AA"),
        (4, "Ipê", None),
    ]
    reference_rows += [(None, "Itu", "AA"), (5, "X", "AA")]
    expected = {
        "UNA": (1, 0, 2),
        "Uma": (1, 1, 2),
        "uma ": (1, 1, 2),
        "Ooooo": (2, 1, 1),
        "Ooooooo": (2, 1, 1),
    }
    expected |= {
        "Itu": (None, 0, 1),
        "Ito": (None, 1, 1),
        "Ipê": (None, None, 0),
        "": (5, 1, 1),
        " ": (5, 1, 1),
    }
    input_rows = [("AA", name) for name in [*expected, None]] * 2 + [(None, "Una")]
    assert_rows_equal(
        resolve(spark, input_rows, reference_rows),
        [("AA", name, *match) for name, match in expected.items()],
    )
    assert_rows_equal(
        resolve(spark, input_rows, []),
        [("AA", name, None, None, 0) for name in expected],
    )
    assert_rows_equal(resolve(spark, [], reference_rows), [])


def test_exact_matches_are_not_shuffled_once_per_character(spark, as_if_large):
    # The names and the typo are synthetic.
    rng = random.Random(7)
    names = ["".join(rng.choices(ascii_uppercase, k=30)) for _ in range(300)]
    input_rows = [("AA", name) for name in [*names, names[0][1:]]]
    resolved_df = resolve(
        spark, input_rows, [(i, name, "AA") for i, name in enumerate(names)]
    )
    assert sum(get_shuffle_row_counts(resolved_df)) < 4 * len(names)
    assert_rows_equal(resolved_df.where("edits = 1"), [("AA", names[0][1:], 0, 1, 1)])


def test_quarantined_rows_preserve_raw_values(spark, odd_dir, tmp_path):
    bronze_df = load(spark, odd_dir, "bronze_accounts")
    validate_rows(bronze_df, str(tmp_path / "kept"), str(tmp_path / "quarantine"))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("kept", "quarantine")
    )
    assert_rows_equal(
        quarantined_df.drop("verdict"),
        bronze_df.join(valid_df, "row_id", "left_anti").collect(),
    )
    assert {row.verdict for row in quarantined_df.collect()} == {
        "missing",
        "unreadable",
        "negative",
    }


def test_deduplication_keeps_first_occurrence_with_all_columns(
    spark, odd_dir, tmp_path
):
    bronze_df = load(spark, odd_dir, "bronze_accounts")
    write_deduplicated_accounts(bronze_df, str(tmp_path))
    first_occurrences = {
        row[1:-1]: row for row in bronze_df.orderBy(desc("row_id")).collect()
    }
    assert_rows_equal(spark.read.parquet(str(tmp_path)), first_occurrences.values())


def test_rejected_files_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    lines_df = load(spark, odd_dir, "csv_lines")
    ingest_deliveries(
        lines_df, FARM_OUTPUT, str(tmp_path / "silver"), str(tmp_path / "quarantine")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    reasons = dict(quarantined_df.select("file_id", "reason").collect())
    assert_rows_equal(
        quarantined_df.drop("reason"),
        lines_df.where(~col("file_id").isin(1, 2, 3)).collect(),
    )
    assert reasons[4] == "colliding names: uf,"
    assert reasons[6] == "missing columns: ano,valor_adicionado_bruto_da_agropecuária"


def test_semicolon_conversion_preserves_fields_and_leaves_other_files_unchanged(spark):
    # The CSV lines are synthetic.
    semicolon_cases = {
        'a;"b;c";d,': ["a", "b;c", "d,"],
        '1.234,5;"x ""y""";': ["1234.5", 'x "y"', ""],
        "1.234; z ;1,2,3": ["1.234", " z ", "1,2,3"],
        "": [],
    }
    comma_rows = [(2, 1, "a,b;c,d"), (2, 2, '"1,5";2;3')]
    lines_df = table(
        spark,
        odd_tables.SCHEMAS["csv_lines"],
        [*[(1, *line) for line in enumerate(semicolon_cases)], *comma_rows],
    )
    converted = sorted(convert_semicolon_files(lines_df).collect())
    assert list(
        csv.reader(line.line_text for line in converted[: len(semicolon_cases)])
    ) == list(semicolon_cases.values())
    assert converted[len(semicolon_cases) :] == comma_rows


def test_semicolon_and_comma_files_aggregate_into_one_panel(spark, tmp_path):
    comma_header = odd_tables.HEADERS[0]
    semicolon_header = odd_tables.HEADERS[3]
    files = [
        [comma_header, "2010,Una,1.5", '2010,Una,"9,5"'],
        [semicolon_header, "2010;una ;1.000,25", " ", ";A, B;2", "2010;Una"],
    ]
    lines = [
        (file_id, *line)
        for file_id, file_lines in enumerate(files)
        for line in enumerate(file_lines)
    ]
    recovered_df = csv_semicolon_recovery(
        spark, odd_tables.write(tmp_path, {"csv_lines": lines})
    )
    assert_rows_equal(recovered_df, [("UNA", 2010, 1001.75), ("A, B", None, 2.0)])


def test_reconciliation_fails_on_layer_mismatch(spark, odd_dir):
    bronze_df = load(spark, odd_dir, "bronze_accounts")
    silver_df = build_silver(bronze_df, BRONZE_FARM_OUTPUT)
    stale_gold_df = build_gold(
        silver_df.where(~col("ano").eqNullSafe(2016)), FARM_OUTPUT
    )
    with pytest.raises(CheckFailed, match="2016"):
        reconcile_layers(bronze_df, silver_df, stale_gold_df)


@pytest.mark.parametrize(
    "members", [[(1,)], [(1,), (2,), (2,)]], ids=["missing", "repeated"]
)
def test_referential_integrity_requires_exactly_one_dimension_row(spark, members):
    with pytest.raises(CheckFailed, match=r"\[2\]"):
        check_referential_integrity(
            table(spark, "key int", [(1,), (2,)]),
            table(spark, "key int", members),
            "key",
        )
