"""SQL expression builders for projections over hundreds of columns.

Building such a projection from ``Column`` objects takes thousands of JVM calls; a SQL string takes one.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, map_from_arrays, try_element_at
from pyspark.sql.types import FractionalType, StringType, StructField

NULL_DOUBLE_SQL = "CAST(NULL AS DOUBLE)"
COLUMNS_PER_SCAN = 64


def split_column_batches(columns: Sequence) -> list[Sequence]:
    """Split columns into batches to scan separately, for per-column computations.

    Whole-stage code generation only applies to narrow scans, and Parquet column pruning avoids reading a column twice.
    """
    return [
        columns[start : start + COLUMNS_PER_SCAN]
        for start in range(0, max(len(columns), 1), COLUMNS_PER_SCAN)
    ]


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def string(value: str) -> str:
    """Format a SQL string literal. Non-identifiers are hex-encoded to bypass escaping and variable substitution."""
    return (
        f"'{value}'" if value.isidentifier() else f"STRING(X'{value.encode().hex()}')"
    )


def as_double(name: str) -> str:
    """Return SQL that casts the column to double."""
    return f"CAST({quoted(name)} AS DOUBLE)"


def number(name: str, fill: float | None = None) -> str:
    """Return SQL that casts the column to double and replaces null and NaN with ``fill`` (null by default)."""
    value_sql = f"nanvl({as_double(name)}, {NULL_DOUBLE_SQL})"
    return value_sql if fill is None else f"coalesce({value_sql}, {constant(fill)})"


def text(name: str) -> str:
    """Return SQL that replaces the missing-value markers '' and 'nan' with null in a string column."""
    return f"CASE WHEN {quoted(name)} NOT IN ('', 'nan') THEN {quoted(name)} END"


def missing_to_null(field: StructField) -> str:
    """Return SQL that replaces missing values with null in a column of any type."""
    if isinstance(field.dataType, StringType):
        return text(field.name)
    return (
        number(field.name)
        if isinstance(field.dataType, FractionalType)
        else quoted(field.name)
    )


def typed_array(expressions: Iterable[str], element_type: str = "DOUBLE") -> Column:
    """Combine SQL expressions into an array column. An empty array is cast to ``element_type`` so it stays typed."""
    elements = ", ".join(expressions)
    return expr(
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def string_array_literal(names: Iterable[str]) -> Column:
    """Build a string array literal, used to map array indices back to feature names."""
    return typed_array(map(string, names), "STRING")


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up each row's key in a small map literal, returning null if it is absent."""
    return try_element_at(
        map_from_arrays(
            string_array_literal(mapping), string_array_literal(mapping.values())
        ),
        key,
    )
