"""Edge-case tests for alert episodes and routing. All samples, calls and alerts are synthetic."""

import json
import random

import pytest

from riskloom.operators import routing
from tests.support import at, make_df, collect_sorted

SAMPLE_SCHEMA = (
    "pod_name string, metric_name string, sampled_at timestamp, reading double"
)


def reference_notifications(rows):
    last_notified, notifications = {}, []
    for delivery_id, _, sent_at, alert_name, _, receiver, firing in sorted(
        rows, key=lambda row: (row[2], row[0])
    ):
        was_firing, notified_at = last_notified.get(
            (alert_name, receiver), (False, None)
        )
        repeat_interval = 3600 if receiver == "critical-alerts" else 12 * 3600
        if firing != was_firing or (
            firing and (sent_at - notified_at).total_seconds() >= repeat_interval
        ):
            notifications.append(
                (
                    delivery_id,
                    "resolved" if not firing else "repeat" if was_firing else "new",
                )
            )
            last_notified[alert_name, receiver] = (firing, sent_at)
    return sorted(notifications)


@pytest.mark.parametrize(
    "fold_limit", [routing.MAX_FOLDED_EVENTS, 5], ids=["folded", "followed"]
)
def test_routing_matches_sequential_reference(spark, monkeypatch, fold_limit):
    monkeypatch.setattr(routing, "MAX_FOLDED_EVENTS", fold_limit)
    rng = random.Random(7)
    rows = []
    for delivery_id in range(1500):
        alert_name = rng.choice(["endless", "flapping"])
        receiver = rng.choice(["critical-alerts", "default"])
        firing = alert_name == "endless" or rng.random() < 0.9
        rows.append(
            (
                delivery_id,
                0,
                at(900 * rng.randrange(300)),
                alert_name,
                "api",
                receiver,
                firing,
            )
        )
    schema = (
        "delivery_id bigint, alert_no int, sent_at timestamp, alert_name string, component string, "
        "receiver string, firing boolean"
    )
    notifications_df = routing.build_notifications(
        make_df(spark, schema, rows + rows[:50])
    )
    assert collect_sorted(
        notifications_df, "delivery_id", "notice"
    ) == reference_notifications(rows)
