"""DuckDB SQL equivalents of the prediction streams' final results."""

from riskloom.plans.common_sql import slot

_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"

PREDICTION_VOLUME = f"""
SELECT *, n_predictions / (60 * window_minutes) AS per_second,
    (sum(n_predictions) OVER (PARTITION BY window_minutes, prediction ORDER BY window_start))::BIGINT AS running_total
FROM (SELECT window_minutes, {slot("scored_at", "60 * window_minutes")} AS window_start,
          IF(score >= 0.5, 'fraud', 'legitimate') AS prediction, count(*) AS n_predictions
      FROM {_PREDICTIONS}, (SELECT unnest([1, 10]) AS window_minutes) GROUP BY 1, 2, 3)
"""

SCORE_HISTOGRAM = f"""
SELECT model_name, {slot("scored_at", 300)} AS window_start, tenths::INT AS bucket_no, tenths / 10 AS upper_bound,
    count(*) FILTER (score <= tenths / 10) AS n_at_or_below
FROM {_PREDICTIONS}, range(11) buckets(tenths) GROUP BY 1, 2, 3, 4
"""

HOURLY_SCORE_SHIFT = f"""
SELECT DISTINCT ON (model_name, hour_start) model_name, hour_start,
    count(*) OVER hourly AS n_1h, avg(score) OVER hourly AS mean_1h,
    count(*) OVER daily AS n_24h, avg(score) OVER daily AS mean_24h,
    abs(mean_1h - mean_24h) AS score_gap, round(score_gap, 9) > 0.1e0 AS shifted
FROM (SELECT *, {slot("scored_at", 3600)} AS hour_start FROM {_PREDICTIONS})
WINDOW hourly AS (PARTITION BY model_name, hour_start),
    daily AS (PARTITION BY model_name ORDER BY epoch(hour_start) RANGE BETWEEN 23 * 3600 PRECEDING AND CURRENT ROW)
"""

RECENT_PREDICTION_STATS = f"""
SELECT model_name, count(*) AS n_recent, min(scored_at) AS oldest_at, max(scored_at) AS newest_at,
    avg((score >= 0.5)::INT) AS flag_rate, avg(score) AS mean_score,
    count(*) FILTER (score > 0.8e0) AS n_high_confidence
FROM (SELECT * FROM {_PREDICTIONS}
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY scored_at DESC, prediction_id DESC) <= 1000)
GROUP BY model_name
"""

LATEST_GAUGES = """
SELECT model_name, metric_name, reading, sampled_at, pod_name,
    CASE metric_name
        WHEN 'recall' THEN IF(reading < 0.75e0, 'red', IF(reading < 0.85e0, 'yellow', 'green'))
        WHEN 'false_positive_rate' THEN IF(reading < 0.1e0, 'green', IF(reading < 0.15e0, 'yellow', 'red'))
    END AS band
FROM metric_samples WHERE model_name IS NOT NULL AND NOT isnan(reading)
QUALIFY row_number() OVER (PARTITION BY model_name, metric_name ORDER BY sampled_at DESC, pod_name DESC) = 1
"""
