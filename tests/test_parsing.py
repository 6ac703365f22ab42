"""Tests for parsing CSV lines, scoring requests and alert deliveries. All inputs, valid or malformed, are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import col

from riskloom.functions.parsing import csv_fields, decimal_number
from riskloom.sources.webhooks import get_rejected_deliveries, explode_alerts
from tests.support import at, make_df, collect_sorted


def apply_parser(spark, parser, texts):
    indexed_df = make_df(spark, "n int, text string", list(enumerate(texts)))
    return [
        row[0] for row in indexed_df.orderBy("n").select(parser(col("text"))).collect()
    ]


def test_decimal_number_parses_only_finite_decimals(spark):
    valid = {"12": 12.0, " -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "12,50",
        "$40.00",
        "1.2.3",
        "1_0",
        "5\n",
        "٣",
    ]
    assert apply_parser(spark, decimal_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"\\\né$', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ] + [['"' * 5000, "x," * 5000]]
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    unclosed_quote_lines = ['a,"b', '"', 'a,"b"",c']
    assert apply_parser(
        spark, csv_fields, [*lines, *unclosed_quote_lines, 'a"b,c']
    ) == [*records, None, None, None, ['a"b', "c"]]


def make_csv_line(schema, **fields):
    return ",".join(
        {"transactionid": "7", **fields}.get(name, "") for name in schema.names
    )


def make_requests_df(spark, payloads):
    rows = [(n, at(n), payload) for n, payload in enumerate(payloads)]
    return make_df(
        spark, "request_id bigint, requested_at timestamp, payload string", rows
    )


def make_deliveries_df(spark, *payloads, endpoint="/alerts/webhook"):
    rows = [(n, at(n), endpoint, payload) for n, payload in enumerate(payloads)]
    return make_df(
        spark,
        "delivery_id bigint, sent_at timestamp, endpoint string, payload string",
        rows,
    )


def test_alert_parsing_applies_defaults_and_rejects_malformed_payloads(spark):
    deliveries_df = make_deliveries_df(
        spark,
        '{"alerts": [5, null, [{"status": "a"}], "{\\"status\\": \\"b\\"}", {"status": null, "labels": null}]}',
        '{"alerts": [{"labels": [1], "status": "c", "status": "resolved"}, {"labels": {"alertname": "\\u00e9"}}]}',
        '{"alerts": {"status": "firing"}}',
        '{"alerts": []}',
        '{"alerts": [{}]',
        '[{"alerts": [{}]}]',
        None,
    )
    assert collect_sorted(
        explode_alerts(deliveries_df), "delivery_id", "alert_no", "alert_name", "status"
    ) == [
        *((0, n, "unknown", "firing") for n in range(5)),
        (1, 0, "unknown", "resolved"),
        (1, 1, "é", "firing"),
    ]
    assert collect_sorted(get_rejected_deliveries(deliveries_df), "delivery_id") == [
        (4,),
        (5,),
        (6,),
    ]
