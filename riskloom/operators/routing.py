"""Alert routing and notification throttling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from riskloom.frames import materialised
from riskloom.operators.ordered import OrderedRows
from riskloom.schema import HOUR_SECONDS

ROUTE_KEY = ["alert_name", "component", "receiver"]
ALERT_KEY = ["delivery_id", "alert_no"]
CRITICAL_RECEIVER = "critical-alerts"
CRITICAL_REPEAT_HOURS = 1
REPEAT_HOURS = 12

MAX_FOLDED_EVENTS = 20_000


def get_routable_alerts(alerts: DataFrame) -> DataFrame:
    """Return firing and resolved alerts with their receiver and a ``firing`` flag."""
    receiver = (
        when(col("severity") == "critical", CRITICAL_RECEIVER)
        .when(col("component") == "data_drift", "drift-alerts")
        .otherwise("default")
    )
    return (
        alerts.where(col("status").isin("firing", "resolved"))
        .withColumns({"receiver": receiver, "firing": col("status") == "firing"})
        .select(*ALERT_KEY, "sent_at", *ROUTE_KEY, "firing")
    )


def build_notifications(alerts: DataFrame) -> DataFrame:
    """Build ``new``, ``repeat`` and ``resolved`` notifications from the output of ``get_routable_alerts``.

    A route's first firing alert opens an incident (``spell``) and its next resolved alert closes it. While it is
    open, a firing alert is sent again once the receiver's repeat interval has elapsed since the last notification.
    """
    order_cols = ["sent_at", *ALERT_KEY]
    firing = col("firing")
    was_firing = coalesce("was_firing", lit(False))
    alert_states = materialised(
        OrderedRows.of(alerts.distinct(), ROUTE_KEY, order_cols)
        .with_latest("was_firing", firing, skip_own_row=True)
        .with_latest("spell", when(firing & ~was_firing, struct(*order_cols)))
        .rows
    )
    transitions = alert_states.where(firing != was_firing).withColumn(
        "notice", when(firing, "new").otherwise("resolved")
    )

    repeat_hours = when(
        col("receiver") == CRITICAL_RECEIVER, CRITICAL_REPEAT_HOURS
    ).otherwise(REPEAT_HOURS)
    interval_micros = repeat_hours.cast("bigint") * (HOUR_SECONDS * 1_000_000)
    sent_at_micros = unix_micros("sent_at")
    repeat_candidates = (
        alert_states.where(
            firing & (sent_at_micros >= unix_micros("spell.sent_at") + interval_micros)
        )
        .groupBy(
            *ROUTE_KEY,
            "spell",
            sent_at_micros.alias("at"),
            interval_micros.alias("spacing"),
        )
        .agg(F.min(struct(*ALERT_KEY)).alias("item"))
    )
    repeats = throttle_events(repeat_candidates, [*ROUTE_KEY, "spell"]).select(
        "item.*",
        timestamp_micros("at").alias("sent_at"),
        *ROUTE_KEY,
        lit("repeat").alias("notice"),
    )
    return repeats.unionByName(transitions.select(repeats.columns))


def throttle_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each group's first event, then every event at least ``spacing`` after the last one kept.

    ``events`` must have the key columns, an integer time ``at`` that is unique within a group, ``spacing`` and an
    ``item`` payload. The rule is sequential, so it is applied as an array fold when all groups are small and by
    pointer jumping when any group exceeds ``MAX_FOLDED_EVENTS``.
    """
    events = materialised(events)
    max_group_size = events.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    return (
        _throttle_by_fold(events, keys)
        if max_group_size <= MAX_FOLDED_EVENTS
        else _throttle_by_pointer_jumping(events, keys)
    )


def _throttle_by_fold(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    def append_if_due(acc: Column, event: Column) -> Column:
        is_due = event["at"] >= element_at(acc, -1)["at"] + col("spacing")
        return when(is_due, concat(acc, array(event))).otherwise(acc)

    groups = events.groupBy(*keys, "spacing").agg(
        sort_array(collect_list(struct("at", "item"))).alias("events")
    )
    return groups.select(
        *keys, inline(aggregate("events", F.slice("events", 1, 1), append_if_due))
    )


def _throttle_by_pointer_jumping(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each event to its next eligible event, then double the hop length until no edges remain."""
    node_key = [*keys, "at"]
    # In descending order, an event sorts before a probe with the same timestamp, so the probe matches it.
    arrivals = events.select(
        *node_key, col("at").alias("instant"), lit(True).alias("is_event")
    )
    probes = events.select(
        *node_key,
        (col("at") + col("spacing")).alias("instant"),
        lit(False).alias("is_event"),
    )
    edges = materialised(
        OrderedRows.of(
            arrivals.unionByName(probes), keys, ["instant", "is_event"], descending=True
        )
        .with_latest("next", when(col("is_event"), col("at")))
        .rows.where("NOT is_event AND next IS NOT NULL")
        .select(*node_key, "next")
    )
    visited = events.groupBy(*keys).agg(F.min("at").alias("at"))
    while not edges.isEmpty():
        successors = visited.join(edges, node_key).select(
            *keys, col("next").alias("at")
        )
        visited = materialised(visited.unionByName(successors).repartition(*node_key))
        next_hops = edges.select(
            *keys, col("at").alias("next"), col("next").alias("beyond")
        )
        edges = materialised(
            edges.join(next_hops, [*keys, "next"]).select(
                *node_key, col("beyond").alias("next")
            )
        )
    return events.join(visited, node_key, "left_semi").select(*node_key, "item")
