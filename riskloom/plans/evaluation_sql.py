"""DuckDB SQL equivalents of the evaluation jobs."""

_HOLDOUT = "SELECT * FROM holdout_scores WHERE score IS NOT NULL AND isfraud IN (0, 1)"

_CONFUSION_METRICS = """
    count(*) FILTER (score >= threshold AND isfraud = 1) AS tp,
    count(*) FILTER (score >= threshold AND isfraud = 0) AS fp,
    count(*) FILTER (score < threshold AND isfraud = 1) AS fn,
    count(*) FILTER (score < threshold AND isfraud = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
    200e0 * fn AS fraud_loss, 5e0 * fp AS false_alarm_cost, fraud_loss + false_alarm_cost AS total_cost,
    50e0 * tp AS value_recovered, total_cost - value_recovered AS net_cost"""


def evaluation_ctes(scores_sql: str, target_pcts: str = "82") -> str:
    """Build the ``curve``, ``ranking`` and ``board`` CTEs from a query of (run_date, model_name, isfraud, score)."""
    return f"""
    WITH scores AS ({scores_sql}),
    curve AS (
        SELECT *, row_number() OVER down AS point_no,
            (sum(frauds) OVER down)::BIGINT AS tp, (sum(legit) OVER down)::BIGINT AS fp,
            (sum(frauds) OVER own)::BIGINT AS n_fraud, (sum(legit) OVER own)::BIGINT AS n_legit
        FROM (SELECT run_date, model_name, score, sum(isfraud) AS frauds, sum(1 - isfraud) AS legit
              FROM scores GROUP BY ALL)
        WINDOW own AS (PARTITION BY run_date, model_name), down AS (own ORDER BY score DESC)),
    ranking AS (
        SELECT *, (row_number() OVER (PARTITION BY run_date ORDER BY auc_roc DESC NULLS LAST, model_name))::INT
            AS model_rank
        FROM (SELECT run_date, model_name, n_fraud, n_legit,
                  sum(frauds * (2 * (n_legit - fp) + legit)) / nullif(2 * n_fraud * n_legit, 0) AS auc_roc,
                  IF(n_fraud * n_legit > 0, sum(frauds * tp / (tp + fp)) / n_fraud, NULL) AS auc_pr
              FROM curve GROUP BY 1, 2, 3, 4)),
    tuned AS (
        SELECT run_date, model_name, target_pct, coalesce(first(score ORDER BY tp / (tp + fp) DESC, score)
            FILTER (n_fraud > 0 AND 100 * tp >= target_pct * n_fraud), 0.5) AS threshold
        FROM curve, (SELECT unnest([{target_pcts}]) AS target_pct) GROUP BY ALL),
    board AS (
        SELECT *, model_rank = 1 AND coalesce(auc_roc >= 0.9, false) AND recall >= 0.8 AS should_deploy
        FROM (SELECT run_date, model_name, target_pct, threshold, {_CONFUSION_METRICS}
              FROM scores JOIN tuned USING (run_date, model_name) GROUP BY 1, 2, 3, 4)
        JOIN ranking USING (run_date, model_name))"""


CONFUSION_AND_COST = f"""
SELECT run_date, model_name, {_CONFUSION_METRICS} FROM ({_HOLDOUT}), (SELECT 0.5 AS threshold) GROUP BY 1, 2
"""

THRESHOLD_SWEEP = f"""
SELECT run_date, model_name, step_no, threshold, tp, fp, fn, recall, precision, total_cost FROM (
    SELECT run_date, model_name, step_no, threshold, {_CONFUSION_METRICS}
    FROM ({_HOLDOUT}), (SELECT i::INT AS step_no, IF(i = 49, 0.9e0, 0.1e0 + i * 0.8e0 / 49) AS threshold
                        FROM range(50) steps(i))
    GROUP BY 1, 2, 3, 4)
"""

CURVE_POINTS = f"""{evaluation_ctes(_HOLDOUT)}
SELECT run_date, model_name, point_no, score AS threshold, tp, fp, tp / nullif(n_fraud, 0) AS recall,
    fp / nullif(n_legit, 0) AS false_positive_rate, IF(point_no = 0, 1, tp / (tp + fp)) AS precision
FROM (SELECT * FROM curve UNION ALL
      SELECT * REPLACE (0 AS point_no, NULL AS score, 0 AS tp, 0 AS fp) FROM curve WHERE curve.point_no = 1)
"""

MODEL_RANKING = f"{evaluation_ctes(_HOLDOUT)} SELECT * FROM ranking"

MODEL_LEADERBOARD = f"""{evaluation_ctes(_HOLDOUT)}
SELECT run_date, model_name, model_rank, auc_roc, auc_pr, threshold, tp, fp, fn, tn, precision, recall, f1,
    total_cost, net_cost
FROM board
"""

RECALL_THRESHOLDS = f"""{evaluation_ctes(_HOLDOUT, "82, 85")}
SELECT run_date, model_name, target_pct, threshold, tp + fp AS n_flagged, precision, recall FROM board
"""

WEIGHTING_GAIN = f"""{evaluation_ctes(_HOLDOUT)}
SELECT run_date, avg(recall) FILTER (plain) AS plain_recall, avg(recall) FILTER (weighted) AS weighted_recall,
    100 * (weighted_recall - plain_recall) AS recall_gain_points,
    avg(net_cost) FILTER (plain) - avg(net_cost) FILTER (weighted) AS net_saving,
    first(model_name ORDER BY recall DESC, model_name) AS best_recall_model,
    first(model_name ORDER BY net_cost, model_name) AS lowest_cost_model
FROM (SELECT *, ends_with(model_name, '_plain') AS plain, ends_with(model_name, '_weighted') AS weighted FROM board)
WHERE plain OR weighted GROUP BY run_date
"""

DEPLOYMENT_HISTORY = f"""{evaluation_ctes(_HOLDOUT)}
SELECT run_date, model_name AS best_model, auc_roc, threshold, recall, should_deploy,
    max(run_date) FILTER (should_deploy) OVER (ORDER BY run_date) AS active_run_date,
    arg_max(model_name, run_date) FILTER (should_deploy) OVER (ORDER BY run_date) AS active_model
FROM board WHERE model_rank = 1 AND auc_roc IS NOT NULL
"""

CURRENT_METRICS = f"""{evaluation_ctes(_HOLDOUT)}
SELECT unnest(['recall', 'precision', 'f1', 'false_positive_rate', 'business_cost', 'auc_roc', 'auc_pr',
               'model_version']) AS metric_name,
    unnest([recall, precision, f1, false_positive_rate, total_cost, auc_roc, auc_pr, 1]) AS reading,
    model_name, run_date
FROM (SELECT * FROM board WHERE auc_roc IS NOT NULL ORDER BY run_date DESC, model_rank LIMIT 1)
"""

PREDICTION_SUMMARY = """
SELECT model_name, count(*) AS n_predictions, 0.5e0 AS threshold, count(*) FILTER (score >= 0.5) AS n_flagged,
    n_flagged / n_predictions AS flag_rate, count(*) FILTER (d > 0.3e0) AS n_high,
    count(*) FILTER (d > 0.1e0) - n_high AS n_medium, n_predictions - n_high - n_medium AS n_low
FROM (SELECT DISTINCT *, abs(score - 0.5e0) AS d FROM prediction_log) GROUP BY model_name
"""
