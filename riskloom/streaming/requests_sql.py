"""DuckDB SQL equivalents of the request streams' final results."""

from riskloom.plans.common_sql import (
    DRIFT_LEVEL,
    parse_decimal,
    names,
    unpivot_numeric,
    psi,
)
from riskloom.plans.scoring_sql import leaf_values_sql
from riskloom.schema import (
    CORE_NUMERIC_COLUMNS,
    CORE_CATEGORICAL_COLUMNS,
    REQUEST_FEATURES,
)

_REQUEST_CTES = f"""
WITH sent AS (
    SELECT DISTINCT request_id, requested_at,
        IF(json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]'), payload, NULL) AS body
    FROM score_requests),
pairs AS MATERIALIZED (
    SELECT request_id, feature, kind, content, {parse_decimal("content")} AS x FROM (
        SELECT request_id, pair.key AS feature, pair.type AS kind, pair.value ->> '$' AS content
        FROM sent, json_each(body) pair
        QUALIFY row_number() OVER (PARTITION BY request_id, pair.key ORDER BY pair.id DESC) = 1)
    WHERE kind != 'NULL'),
judged AS (
    SELECT request_id, requested_at, max(x) FILTER (feature = 'transactionamt') AS transactionamt,
        max(x) FILTER (feature = 'card1') AS card1, max(content) FILTER (feature = 'productcd') AS productcd,
        (count(*) FILTER (feature IN {names(CORE_NUMERIC_COLUMNS + CORE_CATEGORICAL_COLUMNS)}))::INT AS n_declared,
        CASE WHEN body IS NULL THEN 'bad_json'
             WHEN count(*) FILTER (feature = 'transactionamt') = 0 THEN 'missing_amount'
             WHEN bool_or(feature IN {names(CORE_NUMERIC_COLUMNS)} AND x IS NULL
                          OR feature IN {names(CORE_CATEGORICAL_COLUMNS)} AND kind != 'VARCHAR') THEN 'bad_type'
             WHEN transactionamt <= 0 THEN 'non_positive_amount' ELSE 'ok' END AS verdict
    FROM sent LEFT JOIN pairs USING (request_id) GROUP BY request_id, requested_at, body),
accepted AS (SELECT * FROM judged WHERE verdict = 'ok')"""

REQUEST_VERDICTS = f"""{_REQUEST_CTES}
SELECT request_id, judged.verdict, ok.transactionamt, ok.card1, ok.productcd, ok.n_declared
FROM judged LEFT JOIN accepted ok USING (request_id)
"""

_LEAVES = leaf_values_sql(
    "(SELECT request_id AS id, feature, x FROM pairs)", "model_name = 'boost_weighted'"
)

REQUEST_SCORES = f"""{_REQUEST_CTES}
SELECT request_id, requested_at, transactionamt, round(p, 4) AS fraud_probability, p >= 0.5 AS is_fraud,
    CASE WHEN abs(p - 0.5) > 0.3e0 THEN 'high' WHEN abs(p - 0.5) > 0.1e0 THEN 'medium' ELSE 'low' END AS confidence
FROM accepted JOIN (SELECT id AS request_id, 1 / (1 + exp(-round(sum(leaf_value), 9))) AS p
                    FROM {_LEAVES} GROUP BY id) USING (request_id)
"""

DAILY_REQUEST_STABILITY = f"""{_REQUEST_CTES},
baseline AS (SELECT feature AS g, x FROM {unpivot_numeric("train_transaction", REQUEST_FEATURES)} WHERE x IS NOT NULL),
each_day AS (
    SELECT feature AS g, make_timestamp(epoch_us(requested_at))::DATE AS sub, x
    FROM accepted JOIN pairs USING (request_id) WHERE x IS NOT NULL)
SELECT sub AS request_date, g AS feature, n_b AS n_values, psi, {DRIFT_LEVEL} AS drift_level
FROM {psi("baseline", "each_day")} WHERE least(n_a, n_b) >= 10
"""
