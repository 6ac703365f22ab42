"""Shared DuckDB SQL fragments."""

from collections.abc import Iterable

from riskloom.schema import IDENTITY_SCHEMA, TRANSACTION_SCHEMA, column_role

MERGED_FIELDS = [*TRANSACTION_SCHEMA, *IDENTITY_SCHEMA.fields[1:]]
NUMERIC_COLUMNS = [
    field.name for field in MERGED_FIELDS if column_role(field) == "numeric"
]
CATEGORICAL_COLUMNS = [
    field.name for field in MERGED_FIELDS if column_role(field) == "categorical"
]
TRANSACTION_NUMERIC_COLUMNS = [
    name for name in NUMERIC_COLUMNS if name in TRANSACTION_SCHEMA.names
]
TRANSACTION_CATEGORICAL_COLUMNS = [
    name for name in CATEGORICAL_COLUMNS if name in TRANSACTION_SCHEMA.names
]


def names(columns: Iterable[str]) -> str:
    """Format column names as a SQL list of string literals."""
    return "[" + ", ".join(f"'{name}'" for name in columns) + "]"


def merged(dataset: str) -> str:
    """Build a subquery that left-joins transactions to the deduplicated identity table."""
    return f"""(SELECT * FROM {dataset}_transaction
        LEFT JOIN (SELECT DISTINCT * FROM {dataset}_identity) USING (transactionid))"""


def unpivot_numeric(
    table: str, columns: Iterable[str], id_columns: str = "transactionid"
) -> str:
    """Build a subquery that unpivots numeric columns to ``(id_columns, feature, x)``, mapping NaN to null."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(SELECT * REPLACE (IF(isnan(x), NULL, x) AS x)
        FROM (SELECT {id_columns}, unnest({names(columns)}) AS feature, unnest([{values}]) AS x FROM {table}))"""


def unpivot_categorical(
    table: str, columns: Iterable[str], id_columns: str = "transactionid"
) -> str:
    """Build a subquery that unpivots string columns to ``(id_columns, feature, x)``, mapping '' and 'nan' to null."""
    return f"""(SELECT * REPLACE (nullif(nullif(x, ''), 'nan') AS x)
        FROM (SELECT {id_columns}, unnest({names(columns)}) AS feature, unnest([{", ".join(columns)}]) AS x
              FROM {table}))"""


def parse_decimal(string_expr: str) -> str:
    """Build an expression that parses a decimal string as a double, or yields null if invalid or not finite."""
    return rf"""CASE WHEN regexp_full_match({string_expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({string_expr} AS DOUBLE)) THEN try_cast({string_expr} AS DOUBLE) END"""


def slot(timestamp_expr: str, seconds: int | str) -> str:
    """Build an expression that truncates a timestamp to the start of its epoch-aligned time bucket."""
    return f"to_timestamp(epoch_us({timestamp_expr}) // 1000000 // ({seconds}) * ({seconds}))"


def psi(baseline: str, current: str) -> str:
    """Build a subquery for the population stability index of ``current`` (g, sub, x) against ``baseline`` (g, x).

    The subquery returns ``(g, sub, n_a, n_b, n_bins, psi)``.
    """
    return f"""(
    WITH deciles AS (
        SELECT g, count(*) AS n_a, list_sort(list_distinct(list_transform(
            quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]), lambda e: round(e, 9)))) AS e
        FROM {baseline} GROUP BY g),
    bins AS (
        SELECT g, i, e[i] AS low, e[i + 1] AS high, i + 1 = len(e) AS closed
        FROM (SELECT *, unnest(range(1, len(e))) AS i FROM deciles)),
    in_a AS (
        SELECT g, i, count(*) AS k FROM {baseline} JOIN bins USING (g)
        WHERE round(x, 9) >= low AND (round(x, 9) < high OR closed AND round(x, 9) = high) GROUP BY ALL),
    in_b AS (
        SELECT g, sub, i, count(*) AS k FROM {current} JOIN bins USING (g)
        WHERE round(x, 9) >= low AND (round(x, 9) < high OR closed AND round(x, 9) = high) GROUP BY ALL),
    shares AS (
        SELECT g, sub, i, n_a, n_b, coalesce(in_a.k / n_a, 0.0001) AS a, coalesce(in_b.k / n_b, 0.0001) AS b
        FROM (SELECT g, sub, count(*) AS n_b FROM {current} GROUP BY ALL)
        JOIN deciles USING (g) LEFT JOIN bins USING (g)
        LEFT JOIN in_a USING (g, i) LEFT JOIN in_b USING (g, sub, i))
    SELECT g, sub, n_a, n_b, count(i)::INT AS n_bins, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY ALL)"""


DRIFT_LEVEL = (
    "CASE WHEN psi > 0.2 THEN 'HIGH' WHEN psi > 0.1 THEN 'MEDIUM' ELSE 'LOW' END"
)
