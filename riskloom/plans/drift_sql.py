"""DuckDB SQL equivalents of the drift and retraining jobs."""

from riskloom.plans.common_sql import (
    DRIFT_LEVEL,
    NUMERIC_COLUMNS,
    merged,
    names,
    unpivot_numeric,
    psi,
)
from riskloom.plans.sampling_sql import TIME_ORDERED_PERIODS
from riskloom.schema import MONITORED_FEATURES

_PERIODS = f"(SELECT * FROM train_transaction JOIN ({TIME_ORDERED_PERIODS}) USING (transactionid, transactiondt))"


def _drift_ctes(unpivoted_sql: str) -> str:
    """Build the ``stability`` and ``verdicts`` CTEs from a subquery of (period_name, feature, x) rows."""
    return f"""
    WITH cells AS MATERIALIZED (SELECT * FROM {unpivoted_sql} WHERE x IS NOT NULL),
    early AS (SELECT feature AS g, x FROM cells WHERE period_name = 'A'),
    later AS (SELECT feature AS g, 0 AS sub, x FROM cells WHERE period_name = 'B'),
    stability AS (SELECT g AS feature, * FROM {psi("early", "later")}),
    distances AS (
        SELECT feature, max(gap) AS ks_stat FROM (
            SELECT feature, abs(sum(a) OVER up / sum(a) OVER own - sum(b) OVER up / sum(b) OVER own) AS gap
            FROM (SELECT feature, x, count_if(period_name = 'A') AS a, count_if(period_name = 'B') AS b
                  FROM cells GROUP BY ALL)
            WINDOW own AS (PARTITION BY feature), up AS (own ORDER BY x))
        GROUP BY feature),
    tested AS (
        SELECT *, IF(z < 0.2, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)])) AS p
        FROM (SELECT *, ks_stat * sqrt(n_a * n_b / (n_a + n_b)) AS z FROM stability JOIN distances USING (feature))
        WHERE least(n_a, n_b) >= 10),
    verdicts AS (
        SELECT feature, n_a, n_b, psi, ks_stat, round(p, 4) AS p_value, {DRIFT_LEVEL} AS drift_level,
            psi > 0.1 OR p < 0.05 AS drifted,
            (row_number() OVER (ORDER BY round(psi, 9) DESC, feature))::INT AS psi_rank
        FROM tested)"""


_PERIOD_DRIFT_CTES = _drift_ctes(
    unpivot_numeric(_PERIODS, MONITORED_FEATURES, "period_name")
)

FEATURE_STABILITY = f"""{_PERIOD_DRIFT_CTES}
SELECT feature, count(*) FILTER (period_name = 'A') AS n_a, count(*) FILTER (period_name = 'B') AS n_b,
    coalesce(max(n_bins), 0) AS n_bins, coalesce(max(psi), 0) AS psi
FROM (SELECT unnest({names(MONITORED_FEATURES)}) AS feature)
LEFT JOIN cells USING (feature) LEFT JOIN stability USING (feature) GROUP BY feature
"""

FEATURE_DRIFT = f"{_PERIOD_DRIFT_CTES} SELECT * FROM verdicts"

_TRAIN_TEST_VALUES = f"""(SELECT * FROM {unpivot_numeric(merged("train"), NUMERIC_COLUMNS, "'A' AS period_name")}
    UNION ALL SELECT * FROM {unpivot_numeric(merged("test"), NUMERIC_COLUMNS, "'B' AS period_name")})"""

TRAIN_TEST_DRIFT = f"""{_drift_ctes(_TRAIN_TEST_VALUES)}
SELECT feature, n_a AS n_train, n_b AS n_test, psi, ks_stat, p_value, drift_level, drifted FROM verdicts
"""

DRIFT_SUMMARY = f"""{_PERIOD_DRIFT_CTES}
SELECT *, n_high > 3 OR n_drifted * 10 > n_checked * 3 AS retrain_recommended
FROM (SELECT count(*) FILTER (period_name = 'A') AS n_period_a, count(*) FILTER (period_name = 'B') AS n_period_b,
          avg(isfraud) FILTER (period_name = 'A') AS fraud_rate_a,
          avg(isfraud) FILTER (period_name = 'B') AS fraud_rate_b FROM {_PERIODS}),
    (SELECT count(*)::INT AS n_checked, (count(*) FILTER (drifted))::INT AS n_drifted,
         (count(*) FILTER (drift_level = 'HIGH'))::INT AS n_high,
         (count(*) FILTER (drift_level = 'MEDIUM'))::INT AS n_medium,
         (count(*) FILTER (drift_level = 'LOW'))::INT AS n_low,
         coalesce(string_agg(feature, ',' ORDER BY psi_rank) FILTER (psi_rank <= 10), '') AS top_features
     FROM verdicts)
"""

CLIPPED_HISTOGRAMS = f"""{_PERIOD_DRIFT_CTES},
clipped AS (
    SELECT feature, period_name, least(greatest(x, limits[1]), limits[2]) AS x
    FROM cells JOIN (SELECT feature, quantile_cont(x, [0.01, 0.99]) AS limits FROM cells GROUP BY 1) USING (feature)
    WHERE feature IN (SELECT feature FROM verdicts WHERE drifted ORDER BY psi_rank LIMIT 6)),
ranges AS (
    SELECT feature, period_name, count(*) AS n, IF(min(x) = max(x), 0.5, 0) AS padding,
        min(x) - padding AS low, max(x) + padding AS high
    FROM clipped GROUP BY 1, 2),
counted AS (
    SELECT feature, period_name, least(floor(round(50 * (x - low) / (high - low), 9)), 49)::INT AS bin_no,
        count(*) AS k
    FROM clipped JOIN ranges USING (feature, period_name) GROUP BY ALL)
SELECT feature, period_name, bin_no, low + (high - low) * bin_no / 50 AS bin_low,
    low + (high - low) * (bin_no + 1) / 50 AS bin_high, coalesce(k, 0) AS n_values,
    n_values / (n * (high - low) / 50) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counted USING (feature, period_name, bin_no)
"""

_HEALTH_CTES = f"""
WITH RECURSIVE dated AS (
    SELECT *, (score_date - min(score_date) OVER (PARTITION BY model_name))::INT AS day_no
    FROM (SELECT DISTINCT *, make_timestamp(epoch_us(scored_at))::DATE AS score_date FROM prediction_log)),
first_week AS (SELECT model_name AS g, score AS x FROM dated WHERE day_no < 7),
each_day AS (SELECT model_name AS g, day_no AS sub, score AS x FROM dated),
health AS (
    SELECT model_name, score_date, day_no, count(*) AS n_predictions,
        count(*) FILTER (isfraud = 1) AS n_fraud, count(*) FILTER (isfraud = 0) AS n_legit,
        count(*) FILTER (isfraud = 1 AND score >= 0.5) / nullif(n_fraud, 0) AS recall,
        count(*) FILTER (isfraud = 0 AND score >= 0.5) / nullif(n_legit, 0) AS false_positive_rate,
        max(psi) AS score_psi
    FROM dated JOIN {psi("first_week", "each_day")} ON g = model_name AND sub = day_no GROUP BY 1, 2, 3)"""

DAILY_MODEL_HEALTH = f"{_HEALTH_CTES} SELECT * FROM health"

_RETRAIN_CTES = f"""{_HEALTH_CTES},
calendar AS MATERIALIZED (
    SELECT * FROM (SELECT model_name, unnest(range(max(day_no) + 1))::INT AS day_no FROM health GROUP BY 1)
    LEFT JOIN health USING (model_name, day_no)),
hybrid(model_name, day_no, cause, last_retrain) AS (
    SELECT DISTINCT model_name, -1, NULL::VARCHAR, -1 FROM health
    UNION ALL
    SELECT today.model_name, today.day_no,
        CASE WHEN today.day_no - last_retrain >= 30 THEN 'schedule'
             WHEN recall < 0.82e0 OR score_psi > 0.2 THEN 'breach' END AS due,
        IF(due IS NULL, last_retrain, today.day_no)
    FROM hybrid JOIN calendar today ON today.model_name = hybrid.model_name AND today.day_no = hybrid.day_no + 1),
retrains AS (
    SELECT model_name, 'hybrid' AS policy, day_no, cause, IF(cause = 'breach', 1.5e0, 1) AS compute_cost
        FROM hybrid WHERE cause IS NOT NULL
    UNION ALL SELECT model_name, 'periodic', day_no, 'schedule', 1 FROM calendar WHERE day_no % 14 = 0
    UNION ALL SELECT model_name, 'threshold_based', day_no, 'breach', 1
        FROM calendar WHERE recall < 0.8e0 OR score_psi > 0.15)"""

RETRAINING_DAYS = f"{_RETRAIN_CTES} SELECT * FROM retrains"

POLICY_SCORECARD = f"""{_RETRAIN_CTES},
scored AS (
    SELECT model_name, policy, place, count(day_no)::INT AS n_retrains,
        coalesce(string_agg(day_no, ',' ORDER BY day_no), '') AS retrain_days,
        coalesce(sum(compute_cost), 0) AS compute_cost, avg_recall, min_recall, stability,
        avg_recall * stability / greatest(sum(retrains.compute_cost), 0.1) AS policy_score
    FROM (SELECT model_name, avg(recall) AS avg_recall, min(recall) AS min_recall,
              1 - stddev_pop(recall) AS stability,
              unnest(['threshold_based', 'periodic', 'hybrid']) AS policy, unnest([1, 2, 3]) AS place
          FROM health GROUP BY 1)
    LEFT JOIN retrains USING (model_name, policy)
    GROUP BY model_name, policy, place, avg_recall, min_recall, stability)
SELECT * EXCLUDE (place),
    row_number() OVER (PARTITION BY model_name ORDER BY policy_score DESC NULLS LAST, place) = 1 AS recommended
FROM scored
"""
