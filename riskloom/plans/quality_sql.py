"""DuckDB SQL reference queries for the data quality jobs."""

from riskloom.plans.common_sql import merged, names
from riskloom.schema import (
    CORE_NUMERIC_COLUMNS,
    CORE_CATEGORICAL_COLUMNS,
    EXPECTED_NUMERIC_COLUMNS,
    numbered,
)


def _column_stats_sql(dataset: str) -> str:
    return f"""(
    SELECT * FROM (SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS column_no
                   FROM (DESCRIBE SELECT * FROM {merged(dataset)}))
    JOIN (UNPIVOT (SELECT count(nullif(nullif(COLUMNS(*)::VARCHAR, ''), 'nan')) FROM {merged(dataset)})
          ON COLUMNS(*) INTO NAME column_name VALUE n_present) USING (column_name),
    (SELECT count(*) AS n_rows FROM {dataset}_transaction))"""


COLUMN_PROFILE = f"""
SELECT column_name, column_no,
    CASE WHEN column_name = 'transactionid' THEN 'id' WHEN column_name = 'isfraud' THEN 'label'
         WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS column_role,
    n_rows - n_present AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
    100 * n_missing > 80 * n_rows AS mostly_missing
FROM {_column_stats_sql("train")}
"""


def _table_stats_sql(dataset: str, class_balance_sql: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, *, n_with_identity / nullif(n_rows, 0) AS identity_coverage
    FROM (SELECT max(n_rows) AS n_rows, count(*)::INT AS n_cols,
              100 * sum(c.n_rows - n_present) / nullif(sum(c.n_rows), 0) AS missing_pct FROM {_column_stats_sql(dataset)} c),
        ({class_balance_sql}),
        (SELECT count(*) AS n_identity_rows, count(DISTINCT t.transactionid) AS n_with_identity,
             count(DISTINCT i.transactionid) - n_with_identity AS n_orphan_identities
         FROM {dataset}_identity i LEFT JOIN {dataset}_transaction t ON i.transactionid = t.transactionid)"""


_CLASS_BALANCE = """SELECT count(*) FILTER (isfraud = 1) AS n_fraud, count(*) FILTER (isfraud = 0) AS n_legit,
    avg(isfraud) AS fraud_rate FROM train_transaction"""

MERGED_TABLE_STATS = f"{_table_stats_sql('train', _CLASS_BALANCE)} UNION ALL {_table_stats_sql('test', 'SELECT NULL, NULL, NULL')}"


def _quality_checks_sql(dataset: str, required_cols: list[str]) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, unnest([
        {{'check_name': 'min_rows', 'observed': max(n_rows)::DOUBLE, 'severity': 'ERROR'}},
        ('required_columns', {len(required_cols)} - count(*) FILTER (column_name IN {names(required_cols)}), 'ERROR'),
        ('missing_values', count(*) FILTER (5 * n_present < n_rows), 'WARNING'),
        ('numeric_types',
            count(*) FILTER (column_name IN {names(EXPECTED_NUMERIC_COLUMNS)} AND column_type = 'VARCHAR'), 'WARNING'),
        ('negative_amount', (SELECT count(*) FROM {dataset}_transaction WHERE transactionamt < 0), 'WARNING')
    ], recursive := true) FROM {_column_stats_sql(dataset)}"""


_REQUIRED_COLUMNS = ["transactionid", "transactiondt", "transactionamt", "productcd"]

QUALITY_CHECKS = f"""
WITH checks AS (
    {_quality_checks_sql("train", [*_REQUIRED_COLUMNS, "isfraud"])} UNION ALL {_quality_checks_sql("test", _REQUIRED_COLUMNS)}
    UNION ALL SELECT 'train', 'label_binary', count(*) - count(*) FILTER (isfraud IN (0, 1)), 'ERROR'
        FROM train_transaction
    UNION ALL SELECT 'train', 'fraud_rate', avg(isfraud), 'WARNING' FROM train_transaction),
judged AS (
    SELECT dataset, check_name, observed,
        IF(CASE check_name WHEN 'min_rows' THEN observed < 1000 WHEN 'fraud_rate' THEN observed < 0.001
           ELSE observed > 0 END, severity, 'PASS') AS outcome
    FROM checks)
SELECT *, IF(bool_or(outcome = 'ERROR') OVER (PARTITION BY dataset), 'FAIL', 'PASS') AS dataset_status FROM judged
"""

SCHEMA_VIOLATIONS = f"""
WITH demands(table_name, rule, subjects) AS (VALUES
    ('train_transaction', 'required', {names([*_REQUIRED_COLUMNS, "isfraud", *numbered("card", 6)])}),
    ('train_transaction', 'numeric', {names(["transactionid", "isfraud", *CORE_NUMERIC_COLUMNS])}),
    ('train_transaction', 'text', {names(CORE_CATEGORICAL_COLUMNS)}),
    ('train_identity', 'required', ['transactionid']),
    ('train_identity', 'numeric', ['transactionid']),
    ('train_identity', 'text', ['devicetype', 'deviceinfo'])),
stored AS (
    SELECT 'train_transaction' AS table_name, column_name AS subject, column_type FROM (DESCRIBE train_transaction)
    UNION ALL SELECT 'train_identity', column_name, column_type FROM (DESCRIBE train_identity)),
found AS (
    SELECT table_name, rule, subject, (column_type IS NULL OR rule = 'text' AND column_type != 'VARCHAR'
        OR rule = 'numeric' AND column_type NOT IN ('INTEGER', 'BIGINT', 'DOUBLE'))::BIGINT AS violations
    FROM (SELECT *, unnest(subjects) AS subject FROM demands) LEFT JOIN stored USING (table_name, subject)
    UNION ALL SELECT 'train_transaction', 'min_rows', '*', greatest(100000 - count(*), 0) FROM train_transaction
    UNION ALL SELECT 'train_identity', 'min_rows', '*', greatest(1000 - count(*), 0) FROM train_identity
    UNION ALL SELECT 'train_transaction', 'label_values', 'isfraud', count(*) - count(*) FILTER (isfraud IN (0, 1))
        FROM train_transaction)
SELECT *, violations = 0 AS passed, IF(max(violations) OVER () = 0, 'PASS', 'FAIL') AS overall_status FROM found
"""
