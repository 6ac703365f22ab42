"""DuckDB SQL equivalents of the service streams' final results."""

from riskloom.plans.common_sql import slot

_ACCESS_LOG = "(SELECT DISTINCT * FROM access_log)"
_WINDOWED_LATENCIES = f"(SELECT {slot('requested_at', 300)} AS window_start, latency_s FROM {_ACCESS_LOG} WHERE NOT isnan(latency_s))"

REQUEST_RATES = f"""
SELECT window_minutes, {slot("requested_at", "60 * window_minutes")} AS window_start, http_method, endpoint,
    coalesce(status_code, 0) AS status_code, count(*) AS n_requests, count(*) / (60 * window_minutes) AS per_second
FROM {_ACCESS_LOG}, (SELECT unnest([1, 60]) AS window_minutes) GROUP BY 1, 2, 3, 4, 5
"""

LATENCY_HISTOGRAM = f"""
SELECT window_start,
    count(*) FILTER (latency_s <= 0.01e0) AS le_10ms, count(*) FILTER (latency_s <= 0.05e0) AS le_50ms,
    count(*) FILTER (latency_s <= 0.1e0) AS le_100ms, count(*) FILTER (latency_s <= 0.25) AS le_250ms,
    count(*) FILTER (latency_s <= 0.5) AS le_500ms, count(*) FILTER (latency_s <= 1) AS le_1000ms,
    count(*) FILTER (latency_s <= 2.5) AS le_2500ms, count(*) FILTER (latency_s <= 5) AS le_5000ms,
    count(*) AS n_requests, sum(latency_s) AS latency_sum_s
FROM {_WINDOWED_LATENCIES} GROUP BY 1
"""

LATENCY_QUANTILES = f"""
WITH buckets(low, high) AS (VALUES
    (0, 10), (10, 50), (50, 100), (100, 250), (250, 500), (500, 1000), (1000, 2500), (2500, 5000)),
counted AS (
    SELECT window_start, low, high, count(*) AS n_requests, count(*) FILTER (latency_s <= high / 1000) AS reached,
        count(*) FILTER (low > 0 AND latency_s <= low / 1000) AS below
    FROM {_WINDOWED_LATENCIES}, buckets GROUP BY ALL),
quantiles AS (
    SELECT window_start, n_requests, pct, coalesce(
        first(low + (high - low) * (pct * n_requests - 100 * below) / (100 * (reached - below)) ORDER BY low)
            FILTER (100 * reached >= pct * n_requests), 5000) AS ms
    FROM counted, (SELECT unnest([50, 95, 99]) AS pct) GROUP BY 1, 2, 3)
SELECT window_start, n_requests, max(ms) FILTER (pct = 50) AS p50_ms, max(ms) FILTER (pct = 95) AS p95_ms,
    max(ms) FILTER (pct = 99) AS p99_ms,
    CASE WHEN p95_ms < 500 THEN 'green' WHEN p95_ms < 1000 THEN 'yellow' ELSE 'red' END AS p95_band
FROM quantiles GROUP BY 1, 2
"""

ERROR_RATIO = f"""
SELECT to_timestamp((epoch_us(requested_at) // 15000000 + step) * 15) AS window_end, count(*) AS n_requests,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS n_errors, n_errors / n_requests AS error_ratio,
    CASE WHEN error_ratio < 0.01e0 THEN 'green' WHEN error_ratio < 0.05e0 THEN 'yellow' ELSE 'red' END AS band
FROM {_ACCESS_LOG}, range(1, 21) steps(step) GROUP BY 1
"""
