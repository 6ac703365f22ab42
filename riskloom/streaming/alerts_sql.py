"""DuckDB SQL equivalents of the alert streams' final results."""

from riskloom.plans.alerts_sql import DELIVERED_ALERTS

ALERT_ACTIONS = f"""{DELIVERED_ALERTS}
SELECT delivery_id, alert_no, sent_at, alert_name, status,
    IF(trigger_reason IS NULL, 'logged_only', 'retrain_triggered') AS action_taken, trigger_reason, recall_value
FROM alerts
"""

ALERT_NOTIFICATIONS = f"""{DELIVERED_ALERTS},
queue AS MATERIALIZED (
    SELECT *, CASE WHEN severity = 'critical' THEN 'critical-alerts'
                   WHEN component = 'data_drift' THEN 'drift-alerts' ELSE 'default' END AS receiver,
        [alert_name, component, receiver] AS route,
        row_number() OVER (PARTITION BY route ORDER BY sent_at, delivery_id, alert_no) AS turn
    FROM alerts),
walk(route, turn, notice, told_status, told_at) AS (
    SELECT DISTINCT route, 0::BIGINT, NULL::VARCHAR, 'resolved', NULL::BIGINT FROM queue
    UNION ALL
    SELECT queue.route, queue.turn,
        CASE WHEN status = 'firing' AND told_status = 'resolved' THEN 'new'
             WHEN status = 'firing' AND epoch_us(sent_at) - told_at
                 >= IF(receiver = 'critical-alerts', 1, 12) * 3600000000 THEN 'repeat'
             WHEN status = 'resolved' AND told_status = 'firing' THEN 'resolved' END AS told,
        IF(told IS NULL, told_status, status), IF(told IS NULL, told_at, epoch_us(sent_at))
    FROM walk JOIN queue ON queue.route = walk.route AND queue.turn = walk.turn + 1)
SELECT delivery_id, alert_no, sent_at, alert_name, component, receiver, notice
FROM walk JOIN queue USING (route, turn) WHERE notice IS NOT NULL
"""

GAUGE_EPISODES = """
WITH rules(metric_name, alert_name, hold_minutes, severity) AS (VALUES
    ('recall', 'FraudRecallLow', 5, 'critical'), ('false_positive_rate', 'HighFalsePositiveRate', 10, 'warning'),
    ('up', 'APIDown', 1, 'critical')),
checks AS (
    SELECT *, CASE metric_name WHEN 'recall' THEN reading < 0.8e0 WHEN 'up' THEN reading = 0
              ELSE reading > 0.15e0 END AS bad,
        count(*) FILTER (NOT bad) OVER so_far AS run, lead(sampled_at) OVER so_far AS next_at
    FROM (SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(reading)) JOIN rules USING (metric_name)
    WINDOW so_far AS (PARTITION BY pod_name, alert_name ORDER BY sampled_at))
SELECT pod_name, alert_name, pending_at, severity,
    min(sampled_at) FILTER (epoch_us(sampled_at) - epoch_us(pending_at) >= hold_minutes * 60000000) AS firing_at,
    last(next_at ORDER BY sampled_at) AS resolved_at, count(*) AS n_samples,
    IF(firing_at IS NULL, IF(resolved_at IS NULL, 'pending', 'cancelled'),
       IF(resolved_at IS NULL, 'firing', 'resolved')) AS alert_state
FROM (SELECT *, min(sampled_at) OVER (PARTITION BY pod_name, alert_name, run) AS pending_at FROM checks WHERE bad)
GROUP BY 1, 2, 3, 4
"""
