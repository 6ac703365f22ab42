"""Parsing of alert webhook deliveries, whose JSON payloads each contain a list of alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from riskloom.functions.parsing import is_json_object, parse_json_object

_KNOWN_FIELDS_SCHEMA = """
    status string,
    labels struct<alertname string, severity string, component string, instance string, current_recall string>,
    annotations struct<summary string>
"""
_MAP_FIELDS_SCHEMA = "labels map<string, string>, annotations map<string, string>"


def explode_alerts(deliveries_df: DataFrame) -> DataFrame:
    """Explode each payload's ``alerts`` array into one row per alert, filling in defaults for missing fields."""
    payload = col("payload")
    body = parse_json_object(payload, [StructField("alerts", ArrayType(StringType()))])
    # Parsing as array<string> strips the quotes from string elements, so they could be mistaken for objects.
    # VARIANT preserves the distinction but rejects duplicate keys, so use it only for ambiguous payloads.
    variant_alerts = from_json(payload, "alerts array<variant>")["alerts"]
    is_ambiguous = col("body").isNotNull() & payload.rlike(r'"\s*\{')
    elements = coalesce(
        when(is_ambiguous, transform(variant_alerts, lambda element: to_json(element))),
        col("body.fields.alerts"),
    )
    alerts_df = (
        deliveries_df.withColumn("body", body)
        .select(
            "delivery_id",
            "sent_at",
            "endpoint",
            posexplode(elements).alias("alert_no", "element"),
        )
        .withColumns(
            {
                "known": from_json("element", _KNOWN_FIELDS_SCHEMA),
                "sent": from_json("element", _MAP_FIELDS_SCHEMA),
            }
        )
    )
    return alerts_df.select(
        "delivery_id",
        "alert_no",
        "sent_at",
        "endpoint",
        coalesce("known.labels.alertname", lit("unknown")).alias("alert_name"),
        coalesce("known.status", lit("firing")).alias("status"),
        coalesce("known.labels.component", lit("unknown")).alias("component"),
        coalesce("known.labels.instance", lit("unknown")).alias("instance_name"),
        "known.labels.severity",
        "known.labels.current_recall",
        "known.annotations.summary",
        "sent.labels",
        "sent.annotations",
    )


def get_rejected_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries whose payload is not a JSON object."""
    return deliveries_df.where(~is_json_object(col("payload")))
