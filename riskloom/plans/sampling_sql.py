"""DuckDB SQL reference queries for the sampling jobs that do not use randomness."""

TIME_ORDERED_PERIODS = """
SELECT transactionid, transactiondt, row_number() OVER (ORDER BY transactiondt, transactionid) AS row_no,
    IF(row_no <= floor(0.7::DOUBLE * count(*) OVER ()), 'A', 'B') AS period_name
FROM train_transaction
"""

LOWEST_IDS = """
SELECT transactionid, row_number() OVER (ORDER BY transactionid) AS row_no, isfraud, transactiondt
FROM train_transaction QUALIFY row_no <= 50000
"""

CLASS_WEIGHTS = """
SELECT transactionid, isfraud,
    IF(least(frauds, legit) > 0, IF(isfraud = 1, legit / frauds, 1), NULL) AS cost_weight,
    IF(least(frauds, legit) > 0, (frauds + legit) / (2 * IF(isfraud = 1, frauds, legit)), NULL) AS balanced_weight
FROM train_transaction,
    (SELECT count_if(isfraud = 1) AS frauds, count_if(isfraud = 0) AS legit FROM train_transaction)
WHERE isfraud IN (0, 1)
"""
