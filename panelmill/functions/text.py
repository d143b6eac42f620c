"""String helpers for headers, CSV fields and place names."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    java_method,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    trim,
    upper,
    when,
)


def normalize_header(header: str) -> str:
    """Convert a raw header to a column name: strip, lowercase, replace spaces with underscores and remove commas."""
    return header.strip().lower().translate(str.maketrans(" ", "_", ","))


def header_name_of(header: Column) -> Column:
    """Apply the `normalize_header` rules to headers stored as column values."""
    return translate(lower(regexp_replace(header, r"(?U)^\s+|\s+\z", "")), " ,", "_")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def quote_identifier(column: str) -> str:
    """Quote a column name as a standard SQL identifier so that the database preserves its case."""
    return '"' + column.replace('"', '""') + '"'


def split_fields(line: Column, separator: Literal[",", ";"] = ",") -> Column:
    """Split a CSV line on separators outside double quotes. The fields keep their quotes; see `unquote`."""
    # Match a separator and capture up to the next unquoted one. An unclosed quote extends to the end of the line.
    field_pattern = f'{separator}((?:[^{separator}"]++|"[^"]*+"?+)*+)'
    quoted_fields = regexp_extract_all(
        concat(lit(separator), line), lit(field_pattern), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, separator, -1))


def quote(text: Column) -> Column:
    """Format text as a double-quoted CSV field; the inverse of `unquote`."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape the doubled quotes inside."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def fold_name(name: Column) -> Column:
    """Normalize a name: strip accents, convert to uppercase, and trim and collapse whitespace.

    Spark has no function for Unicode canonical decomposition (NFD), so this calls its bundled ICU library.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), name, lit(False)
    )
    unaccented = upper(
        regexp_replace(when(name.isNotNull(), decomposed), r"\p{M}+", "")
    )
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))
