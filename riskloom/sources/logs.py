"""Event logs of the scoring service. Events may arrive late and may be duplicated."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import read_table


class EventLog(NamedTuple):
    """An event table's name, key column (if any) and event-time column."""

    table: str
    key: str | None
    time: str

    def read(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read deduplicated events, selecting the key and ``columns`` first so that only those are shuffled."""
        return (
            read_table(spark, data_dir, self.table)
            .select(self.key, *columns)
            .distinct()
        )


UPLOAD_LOG = EventLog("upload_lines", "line_id", "delivered_at")
REQUEST_LOG = EventLog("score_requests", "request_id", "requested_at")
OUTCOME_LOG = EventLog("request_outcomes", "outcome_id", "confirmed_at")
PREDICTION_LOG = EventLog("prediction_log", "prediction_id", "scored_at")
ACCESS_LOG = EventLog("access_log", "entry_id", "requested_at")
METRIC_LOG = EventLog("metric_samples", None, "sampled_at")
WEBHOOK_LOG = EventLog("alert_webhooks", "delivery_id", "sent_at")
