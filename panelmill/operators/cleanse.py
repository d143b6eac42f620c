"""Clean raw data into a typed panel with one row per key."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelmill.errors import HeaderError
from panelmill.functions.cells import (
    cast_measure,
    cast_period,
    empty_to_null,
    normalize_entity,
)
from panelmill.functions.text import column_named, normalize_header
from panelmill.operators.totals import (
    consolidate_by_entity,
    consolidate_panel,
    split_for_preaggregation,
)
from panelmill.spec import PanelSpec


def validate_headers(headers: Sequence[str], required: Iterable[str] = ()) -> list[str]:
    """Return the normalised headers, raising `HeaderError` if any collide or a required column is missing."""
    names = [normalize_header(header) for header in headers]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise HeaderError(f"headers collide after normalisation: {duplicates}")
    if missing := [name for name in required if name not in names]:
        raise HeaderError(f"missing required columns {missing}; found {names}")
    return names


def normalize_headers(raw: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Normalise all column names; see `validate_headers`."""
    return raw.toDF(*validate_headers(raw.columns, required))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so names can be swapped. Missing columns are ignored."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def typed_columns(spec: PanelSpec) -> list[Column]:
    """Return expressions that parse the entity, period and value from raw columns with normalised headers."""
    source_columns = {
        name: column_named(spec.source_of(name)) for name in [*spec.key, spec.value]
    }
    return [
        *[
            normalize_entity(empty_to_null(source_columns[name])).alias(name)
            for name in spec.entity
        ],
        cast_period(source_columns[spec.period]).alias(spec.period),
        cast_measure(source_columns[spec.value]).alias(spec.value),
    ]


def filter_non_negative(df: DataFrame, value_column: str) -> DataFrame:
    """Drop rows whose value is null or negative. Zero is kept, as is NaN, which Spark orders above all numbers."""
    return df.where(col(value_column) >= 0)


def build_silver(raw: DataFrame, spec: PanelSpec, by_entity: bool = False) -> DataFrame:
    """Clean raw rows and sum their values by key in a single shuffle.

    Negative amounts are dropped before summing rather than netted. Null entities and periods form their own groups.

    With ``by_entity``, a downstream window or join on the entity can reuse that shuffle. This costs up to two extra
    scans, so it suits columnar tables rather than CSV. It is ignored for exact decimals, which are summed in one step.
    """

    def clean_rows(df: DataFrame) -> DataFrame:
        return filter_non_negative(df.select(typed_columns(spec)), spec.value)

    normalized = normalize_headers(raw, required=spec.sources)
    if by_entity and spec.entity and spec.decimals is None:
        entity_columns = [spec.source_of(name) for name in spec.entity]
        to_preaggregate, remaining = split_for_preaggregation(
            normalized, entity_columns, spec.source_of(spec.period)
        )
        preaggregated = consolidate_panel(
            clean_rows(to_preaggregate), spec.entity, spec.period, spec.value
        )
        return consolidate_by_entity(
            clean_rows(remaining).unionByName(preaggregated),
            spec.entity,
            spec.period,
            spec.value,
        )
    return consolidate_panel(
        clean_rows(normalized), spec.entity, spec.period, spec.value, spec.decimals
    )
