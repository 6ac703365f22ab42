"""DuckDB SQL equivalent of the outcome stream's final result."""

from riskloom.streaming.requests_sql import REQUEST_SCORES

MATCHED_OUTCOMES = f"""
SELECT request_id, requested_at, 'boost_weighted' AS model_name, 0.5e0 AS threshold, fraud_probability, is_fraud,
    isfraud AS confirmed_label, confirmed_at,
    CASE isfraud WHEN 1 THEN IF(is_fraud, 'tp', 'fn') WHEN 0 THEN IF(is_fraud, 'fp', 'tn') ELSE 'open' END AS verdict
FROM ({REQUEST_SCORES}) LEFT JOIN (
    SELECT request_id, isfraud, confirmed_at FROM request_outcomes WHERE isfraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1
) USING (request_id)
"""
