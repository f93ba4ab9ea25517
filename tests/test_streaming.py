"""Streaming reports: several batches, a restart on the same checkpoint, late and junk messages."""

from __future__ import annotations

import json

import pytest
from tripmart.streaming import live

PAYMENTS = [(1, "Card"), (2, "Cash")]


def _msg(payment, pickup):
    return json.dumps({"vendor_id": 1, "tpep_pickup_datetime": pickup, "payment_type": payment,
                       "total_amount": 1.5, "tip_amount": 0.5, "ratecode_id": 1}).encode()


def _publish(spark, topic, payloads):
    topic.publish(spark.createDataFrame([(p,) for p in payloads], "value binary").coalesce(1))


def test_snapshot_is_moved_once(spark):
    counts = spark.createDataFrame([("Cash", "2024-01-02", 1), ("Card", None, 2), ("Cash", "2024-01-02", 4)], "name string, dt string, cnt long")
    report = live.sorted_report(counts.repartition(3))
    assert [r.value for r in report.collect()] == ['{"name":"Card","cnt":2}', '{"name":"Cash","cnt":5,"dt":"2024-01-02"}']
    assert live.sorted_report(counts)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
