import csv
import io
import math
import unicodedata

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from panelmill.functions.cells import (
    cast_comma_measure,
    cast_measure,
    cast_period,
    normalize_entity,
)
from panelmill.functions.numbers import annual_percent_change, percent_change
from panelmill.functions.text import (
    fold_name,
    normalize_header,
    header_name_of,
    split_fields,
    unquote,
)
from tests.helpers import assert_rows_equal, settings, table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def assert_maps(spark, transform, expected):
    input_df = table(spark, "cell string", [(cell,) for cell in expected])
    assert_rows_equal(input_df.select("cell", transform(col("cell"))), expected.items())


def test_cast_period_trims_whitespace_and_truncates_fractions(either_mode):
    valid = {
        " 2010\t": 2010,
        "2010.7": 2010,
        "2010.": 2010,
        "+7": 7,
        "-7.9": -7,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "2147483648",
        "2O10",
        "2010/10",
        "2e3",
        ".5",
        "20 10",
        "2010.5.1",
        "",
        None,
    ]
    assert_maps(either_mode, cast_period, valid | dict.fromkeys(invalid))


def test_cast_measure_accepts_only_dot_decimal_numbers(either_mode):
    valid = {
        "1.5": 1.5,
        " -2\n": -2.0,
        "+.5": 0.5,
        "8.": 8.0,
        "2E+2": 200.0,
        "NaN": math.nan,
        "Infinity": math.inf,
    }
    invalid = ["1,5", "12d", "1f", "0x1p3", "1e", ".", "-", "R$ 3", "1 000", "", None]
    assert_maps(either_mode, cast_measure, valid | dict.fromkeys(invalid))


def test_cast_comma_measure_requires_valid_digit_grouping(either_mode):
    valid = {
        "1,5": 1.5,
        "1234,5": 1234.5,
        " 1.234,5 ": 1234.5,
        "-1.234.567,89": -1234567.89,
    }
    invalid = ["1.234", "12.34,5", "1234.567,8", "1,", ",5", "1,2,3", "1,5e3", None]
    assert_maps(either_mode, cast_comma_measure, valid | dict.fromkeys(invalid))


def test_casts_accept_inferred_numeric_types(either_mode):
    typed_df = table(
        either_mode, "year double, amount double", [(2010.7, 1e22), (None, 0.1 + 0.2)]
    )
    result_df = typed_df.select(cast_period(col("year")), cast_measure(col("amount")))
    assert list(map(tuple, result_df.collect())) == [(2010, 1e22), (None, 0.1 + 0.2)]


def test_normalize_entity_trims_only_ascii_spaces(spark):
    assert_maps(
        spark,
        normalize_entity,
        {" são  luís ": "SÃO  LUÍS", "óleo\t": "ÓLEO\t", "a\xa0": "A\xa0", "  ": ""},
    )


def test_percent_change_is_null_for_zero_base(either_mode):
    pairs_df = table(
        either_mode,
        "now double, before double",
        [(400.0, 100.0), (5.0, 0.0), (0.0, 5.0), (1.0, None)],
    )
    current, previous = col("now"), col("before")
    changes_df = pairs_df.select(
        percent_change(current, previous),
        annual_percent_change(current, previous, lit(2)),
    )
    assert_rows_equal(
        changes_df, [(300.0, 100.0), (None, None), (-100.0, -100.0), (None, None)]
    )


def test_header_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Ano\t": "ano",
        "Cód. do  Município": "cód._do__município",
        "a, b ,\xa0": "a_b_",
        "x;Y": "x;y",
        "": "",
    }
    assert {raw: normalize_header(raw) for raw in expected} == expected
    assert_maps(spark, header_name_of, expected)


@example_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(records=st.lists(st.lists(st.text(r' ,"aç\;'), min_size=1), min_size=20))
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = table(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert [
        row[0]
        for row in lines_df.select(
            F.transform(split_fields(col("line")), unquote)
        ).collect()
    ] == records


def test_split_fields_handles_very_long_quoted_field(spark):
    field = '"' + 'a"",' * 100_000 + '"'
    assert_maps(spark, lambda line: size(split_fields(line)), {f"1,{field},2": 3})


def test_fold_name_applies_unicode_decomposition_across_scripts(spark):
    def reference_fold(name):
        letters = "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.category(c).startswith("M")
        )
        return " ".join(letters.upper().split())

    names = [
        " São\xa0 Luís\t",
        "São",
        "Hà Nội",
        "Αθήνα",
        "Йошкар",
        "서울",
        "Søby",
        "Straße",
        "",
    ]
    assert_maps(
        spark, fold_name, {name: reference_fold(name) for name in names} | {None: None}
    )
