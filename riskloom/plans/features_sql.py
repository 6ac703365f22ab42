"""DuckDB SQL reference queries for the feature jobs."""

from riskloom.plans.common_sql import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    TRANSACTION_NUMERIC_COLUMNS,
    TRANSACTION_CATEGORICAL_COLUMNS,
    merged,
    unpivot_numeric,
    unpivot_categorical,
)

_CARD_EMAIL_KEY = "coalesce(card1::VARCHAR, 'nan') || '_' || coalesce(nullif(p_emaildomain, ''), 'nan')"

ROW_FEATURES = f"""
SELECT transactionid,
    CASE WHEN transactionamt > -1 AND NOT isnan(transactionamt) THEN ln(1 + transactionamt) END
        AS transactionamt_log,
    ((floor(transactiondt / 3600) % 24 + 24) % 24)::INT AS txn_hour,
    ((floor(transactiondt / 86400) % 7 + 7) % 7)::INT AS txn_day,
    ((floor(transactiondt / 604800) % 52 + 52) % 52)::INT AS txn_week,
    {_CARD_EMAIL_KEY} AS card1_email
FROM train_transaction
"""

ENTITY_AMOUNTS = """
WITH t AS (
    SELECT transactionid, card1, IF(isnan(addr1), NULL, addr1) AS addr1,
        IF(isnan(transactionamt), NULL, transactionamt) AS amount
    FROM train_transaction)
SELECT transactionid, cards.* EXCLUDE (card1), addresses.* EXCLUDE (addr1),
    abs(amount - card1_txn_mean) AS amt_deviation_from_card_mean
FROM t
LEFT JOIN (SELECT card1, count(amount) AS card1_txn_count, avg(amount) AS card1_txn_mean,
               stddev_samp(amount) AS card1_txn_std FROM t GROUP BY card1) cards USING (card1)
LEFT JOIN (SELECT addr1, count(amount) AS addr1_txn_count, avg(amount) AS addr1_txn_mean
           FROM t GROUP BY addr1) addresses USING (addr1)
"""

MEDIAN_FILL = f"""
SELECT feature, n_train_values, fill_value, count(*) - count(x) AS n_filled,
    avg(coalesce(x, fill_value)) AS test_mean
FROM (SELECT feature, count(x) AS n_train_values, coalesce(median(x), 0) AS fill_value
      FROM {unpivot_numeric(merged("train"), NUMERIC_COLUMNS)} GROUP BY feature)
JOIN {unpivot_numeric(merged("test"), NUMERIC_COLUMNS)} USING (feature)
GROUP BY ALL
"""

STANDARD_SCALING = f"""
SELECT feature, centre, divisor, min((x - centre) / divisor) AS test_min, max((x - centre) / divisor) AS test_max
FROM (SELECT feature, coalesce(avg(x), 0) AS centre, IF(min(x) < max(x), stddev_pop(x), 1) AS divisor
      FROM {unpivot_numeric("train_transaction", TRANSACTION_NUMERIC_COLUMNS)} GROUP BY feature)
JOIN {unpivot_numeric("test_transaction", TRANSACTION_NUMERIC_COLUMNS)} USING (feature)
GROUP BY ALL
"""

_FILL_PLAN_CTE = """
plan AS (
    SELECT feature, coalesce(max(n) FILTER (x IS NULL), 0) AS n_missing,
        first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS fill_value,
        coalesce(max(n) FILTER (x IS NOT NULL), 0) AS fill_count, count(x) AS n_distinct,
        list(x ORDER BY x) FILTER (x IS NOT NULL) AS seen
    FROM (SELECT feature, x, count(*) AS n FROM cells GROUP BY ALL) GROUP BY feature)"""

CATEGORY_FILL_PLAN = f"""
WITH cells AS {unpivot_categorical(merged("train"), CATEGORICAL_COLUMNS)}, {_FILL_PLAN_CTE}
SELECT * EXCLUDE (seen), IF(n_distinct <= 10, 'label', 'target') AS encoder FROM plan
"""

CATEGORY_CODES = f"""
WITH cells AS {unpivot_categorical("train_transaction", TRANSACTION_CATEGORICAL_COLUMNS)}, {_FILL_PLAN_CTE}
SELECT transactionid, feature,
    coalesce(list_position(seen, coalesce(x, fill_value)) - 1, n_distinct)::INT AS category_code,
    category_code = n_distinct AS unseen
FROM {unpivot_categorical("test_transaction", TRANSACTION_CATEGORICAL_COLUMNS)} JOIN plan USING (feature)
WHERE n_distinct BETWEEN 1 AND 10
"""


def _unpivot_with_card_email(dataset: str, passthrough_col: str) -> str:
    source_sql = f"(SELECT *, {_CARD_EMAIL_KEY} AS card1_email FROM {merged(dataset)})"
    return unpivot_categorical(
        source_sql, [*CATEGORICAL_COLUMNS, "card1_email"], passthrough_col
    )


CATEGORY_FRAUD_RATES = f"""
WITH cells AS (SELECT * FROM {_unpivot_with_card_email("train", "isfraud")} WHERE isfraud IN (0, 1)), {_FILL_PLAN_CTE},
learned AS (
    SELECT feature, coalesce(x, fill_value) AS filled, count(*) AS n, avg(isfraud) AS rate,
        1 / (1 + exp(-(n - 5) / 10)) AS trust
    FROM cells JOIN plan USING (feature) GROUP BY 1, 2)
SELECT transactionid, feature, coalesce(n, 0) AS n_train,
    coalesce(trust * rate + (1 - trust) * prior, prior) AS encoded
FROM (SELECT transactionid, feature, coalesce(x, fill_value) AS filled
      FROM {_unpivot_with_card_email("test", "transactionid")} JOIN plan USING (feature) WHERE n_distinct > 10)
LEFT JOIN learned USING (feature, filled), (SELECT avg(isfraud) AS prior FROM cells)
"""
