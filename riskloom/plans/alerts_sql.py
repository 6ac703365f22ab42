"""DuckDB SQL equivalents of the batch alert jobs."""

from riskloom.plans.common_sql import parse_decimal

DELIVERED_ALERTS = """
WITH RECURSIVE lists AS (
    SELECT DISTINCT delivery_id, sent_at, endpoint,
        json_extract(IF(json_valid(payload), payload, '{}'), '$.alerts[*]') AS items
    FROM alert_webhooks),
alerts AS MATERIALIZED (
    SELECT delivery_id, alert_no, sent_at,
        coalesce(item ->> '$.labels.alertname', 'unknown') AS alert_name,
        coalesce(item ->> '$.status', 'firing') AS status,
        coalesce(item ->> '$.labels.instance', 'unknown') AS instance_name,
        coalesce(item ->> '$.labels.component', 'unknown') AS component,
        item ->> '$.labels.severity' AS severity,
        item ->> '$.annotations.summary' AS summary,
        CASE WHEN status != 'firing' THEN NULL WHEN endpoint = '/alerts/drift' THEN 'data_drift'
             WHEN alert_name = 'FraudRecallLow' THEN 'recall_drop'
             WHEN alert_name = 'PredictionDistributionShift' THEN 'data_drift'
             WHEN alert_name = 'HighFalsePositiveRate' THEN 'model_drift' END AS trigger_reason,
        IF(trigger_reason = 'recall_drop', coalesce(item ->> '$.labels.current_recall', ''), NULL) AS recall_value
    FROM (SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS alert_no FROM lists))"""

LATEST_ALERTS = f"""{DELIVERED_ALERTS}
SELECT (row_number() OVER (ORDER BY sent_at DESC, delivery_id DESC, alert_no DESC))::INT AS recency,
    delivery_id, alert_no, sent_at, alert_name, status, summary, count(*) OVER () AS n_total
FROM alerts QUALIFY recency <= 20
"""

ALERT_STATES = f"""{DELIVERED_ALERTS}
SELECT alert_name, instance_name, last(status ORDER BY sent_at, delivery_id, alert_no) AS current_status,
    min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_entries,
    count(*) FILTER (status = 'firing') AS n_firing
FROM alerts GROUP BY 1, 2
"""

ALERT_TRIAGE = rf"""{DELIVERED_ALERTS}
SELECT delivery_id, alert_no, trigger_reason,
    CASE WHEN trigger_reason IS NULL THEN 'LOW' WHEN trigger_reason = 'model_drift' OR recall < 0.75 THEN 'HIGH'
         ELSE 'MEDIUM' END AS severity,
    CASE trigger_reason WHEN 'recall_drop' THEN 'retrain_model,update_threshold'
         WHEN 'model_drift' THEN 'retrain_model,run_drift_simulation'
         WHEN 'data_drift' THEN 'run_drift_simulation,retrain_model' ELSE 'monitor' END AS actions,
    recall AS current_recall, round(0.8 - recall, 4) AS recall_gap, trigger_reason IS NOT NULL AS retrain_recommended
FROM (SELECT *, regexp_replace(recall_value, '^\s+|\s+$', '', 'g') AS bare, {parse_decimal("bare")} AS recall FROM alerts)
WHERE status = 'firing'
"""


def _alert_episodes_sql(events_sql: str, checks_sql: str) -> str:
    """Build CTEs that group consecutive breached 15-second ticks into alert episodes.

    ``events_sql`` must return (g, micros). ``checks_sql`` is evaluated at every tick in the events' time range
    and must return (g, series, tick, hold, breached, detail).
    """
    return f"""
    WITH events AS (SELECT *, micros // 15000000 AS tick FROM ({events_sql})),
    spans AS (SELECT g, (min(micros) + 14999999) // 15000000 AS first_tick, max(tick) AS last_tick
              FROM events GROUP BY g),
    timeline AS (
        SELECT * FROM (SELECT g, first_tick, unnest(range(first_tick - 1, last_tick + 1)) AS tick FROM spans)
        LEFT JOIN events USING (g, tick)),
    checks AS (SELECT * FROM ({checks_sql}) JOIN spans USING (g) WHERE breached AND tick >= first_tick),
    episodes AS (
        SELECT series, max(detail) AS detail, to_timestamp(min(tick) * 15) AS pending_at,
            IF(count(*) > hold / 15, to_timestamp(min(tick) * 15 + hold), NULL) AS firing_at,
            IF(max(tick) < last_tick, to_timestamp(max(tick) * 15 + 15), NULL) AS resolved_at
        FROM (SELECT *, tick - row_number() OVER (PARTITION BY series ORDER BY tick) AS run FROM checks)
        GROUP BY series, run, hold, last_tick)"""


_ACCESS_LOG = (
    "SELECT DISTINCT *, 0 AS g, epoch_us(requested_at) AS micros FROM access_log"
)
_SERVICE_CHECKS = """
    SELECT g, tick, unnest(['HighAPILatency', 'HighErrorRate', 'LowRequestVolume']) AS series,
        unnest([120, 120, 1800]) AS hold, unnest(['warning', 'critical', 'info']) AS detail,
        unnest(outcomes) AS breached
    FROM (SELECT g, tick, [20 * sum(slow) OVER five > sum(timed) OVER five,
                           20 * sum(errors) OVER five > sum(calls) OVER five,
                           sum(calls) OVER fifteen < 9] AS outcomes
          FROM (SELECT g, tick, count(micros) AS calls, count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors,
                    count(*) FILTER (NOT isnan(latency_s)) AS timed,
                    count(*) FILTER (NOT isnan(latency_s) AND latency_s > 1) AS slow FROM timeline GROUP BY ALL)
          WINDOW five AS (ORDER BY tick ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
              fifteen AS (ORDER BY tick ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))"""

SERVICE_EPISODES = f"""{_alert_episodes_sql(_ACCESS_LOG, _SERVICE_CHECKS)}
SELECT series AS alert_name, pending_at, detail AS severity, firing_at, resolved_at FROM episodes
"""

_PREDICTIONS = "SELECT DISTINCT *, model_name AS g, epoch_us(scored_at) AS micros FROM prediction_log"
_SHIFT_CHECKS = """
    SELECT g, tick, g AS series, 900 AS hold,
        abs(sum(total) OVER hourly / nullif(sum(n) OVER hourly, 0) - sum(total) OVER daily / sum(n) OVER daily)
            AS detail,
        round(detail, 9) > 0.1e0 AS breached
    FROM (SELECT g, tick, count(score) AS n, sum(score) AS total FROM timeline GROUP BY ALL)
    WINDOW hourly AS (PARTITION BY g ORDER BY tick ROWS BETWEEN 240 PRECEDING AND 1 PRECEDING),
        daily AS (PARTITION BY g ORDER BY tick ROWS BETWEEN 5760 PRECEDING AND 1 PRECEDING)"""

SCORE_SHIFT_EPISODES = f"""{_alert_episodes_sql(_PREDICTIONS, _SHIFT_CHECKS)}
SELECT series AS model_name, pending_at, firing_at, resolved_at, detail AS peak_gap FROM episodes
"""
