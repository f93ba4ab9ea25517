"""Trip messages: decoding, the payload audit and publishing CSV records as messages."""

from __future__ import annotations

import json
import os

import pytest

from tests.conftest import assert_same, data_root
from tripmart.plans import messages


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_and_audit_match_sql(spark, which):
    folder = os.path.join(data_root(), which)
    assert_same(messages.trip_message_decode_query(spark, folder), folder, messages.TRIP_MESSAGE_DECODE_SQL)
    assert_same(messages.message_decode_audit_query(spark, folder), folder, messages.MESSAGE_DECODE_AUDIT_SQL)


def test_audit_counts_repeats_across_partitions(spark):
    # Made-up payloads: A is sent three times over two partitions, B once, plus junk and NULL.
    a, b = b'{"payment_type": 1}', b'{"payment_type": 2}'
    rows = [(0, 1, a), (1, 1, b"{}"), (1, 2, a), (0, 3, a), (1, 4, None), (0, 5, b"[1]"), (0, 6, b), (1, 7, b"ping")]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, value binary")
    got = {r[0]: tuple(r[1:]) for r in messages.audit_messages(df).collect()}
    assert got == {0: (4, 0, 1, 1), 1: (4, 1, 1, 1)}
