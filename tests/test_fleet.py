"""Fleet use, mart coverage, late messages and neighbouring words, against SQL and on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same
from tripmart.plans import fleet, mart, messages, text
from tripmart.plans.common import CodeTables

CASES = [
    (fleet.peak_trips_in_progress_query, fleet.PEAK_TRIPS_IN_PROGRESS_SQL),
    (fleet.zone_pair_travel_times_query, fleet.ZONE_PAIR_TRAVEL_TIMES_SQL),
    (fleet.zone_longest_waits_query, fleet.ZONE_LONGEST_WAITS_SQL),
    (mart.mart_revenue_coverage_query, mart.MART_REVENUE_COVERAGE_SQL),
    (messages.late_message_report_query, messages.LATE_MESSAGE_REPORT_SQL),
    (text.word_collocations_query, text.WORD_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_sf001, tables_odd, query, sql):
    for tables in (tables_sf001, tables_odd):
        assert_same(query(spark, tables), tables, sql)


def _at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def _trips(spark, rows):
    return spark.createDataFrame(
        rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocation_id int, dolocation_id int")


def test_a_trip_that_ends_when_another_begins_does_not_overlap_it(spark):
    rows = [
        (_at(1, 10), _at(1, 11), 1, 2), (_at(1, 11), _at(1, 12), 1, 2),
        (_at(1, 23, 30), _at(2, 0, 30), 1, 2), (_at(1, 23, 40), _at(3, 0), 1, 2),
        (_at(5, 9), _at(5, 9), 1, 2), (_at(5, 9), _at(5, 8), 1, 2), (None, _at(5, 9), 1, 2), (_at(5, 9), None, 1, 2),
    ]
    found = {tuple(r) for r in fleet.peak_in_progress(_trips(spark, rows)).collect()}
    assert found == {(dt.date(2024, 1, 1), 2, _at(1, 23, 40)), (dt.date(2024, 1, 2), 2, _at(2, 0))}
    assert fleet.peak_in_progress(_trips(spark, [])).count() == 0


def test_travel_times_are_times_that_occur(spark):
    start = _at(1, 10)
    rows = [(start, start + dt.timedelta(seconds=s), 1, 2) for s in (40, 10, 30, 20)]
    rows += [(start, start + dt.timedelta(seconds=1.5), 2, 1), (start, start, 2, 1), (start, _at(1, 11), None, 1)]
    found = {tuple(r) for r in fleet.zone_travel_times(_trips(spark, rows)).collect()}
    assert found == {(1, 2, 4, 20.0, 40.0), (2, 1, 1, 1.5, 1.5)}


def test_coverage_counts_every_trip_once(spark):
    def codes(*ids):
        return spark.createDataFrame([(i, "same name") for i in ids], "id int, name string")

    trips = spark.createDataFrame(
        [("01", 1, 1, 1.1), ("1", 1, 1, 2.2), (" 1", 1, 1, None), (None, None, None, -3.0), ("1", 9, 1, 4.0)],
        "vendor_id string, payment_type int, ratecode_id int, total_amount double").selectExpr(
        "*", "TIMESTAMP_NTZ'2024-01-01 10:00:00' AS tpep_pickup_datetime")
    found = {tuple(r)[1:] for r in mart.revenue_coverage(trips, CodeTables(codes(1, 2), codes(1), codes(1, 2))).collect()}
    assert found == {(True, True, True, 2, 3.3), (False, True, True, 1, None), (False, False, False, 1, -3.0),
                     (True, False, True, 1, 4.0)}


def test_late_messages_count_by_calendar_day_and_name(spark):
    def message(arrival, payload):
        return arrival, payload.encode()

    rows = [
        message(_at(2, 0, 1), '{"payment_type": 1, "tpep_pickup_datetime": "2024-01-01 23:59:00"}'),
        message(_at(2, 5), '{"payment_type": 2, "tpep_pickup_datetime": "2024-01-01T10:00:00.000Z"}'),
        message(_at(2, 5), '{"payment_type": 1, "tpep_pickup_datetime": "2024-01-02 00:00:00"}'),
        message(_at(2, 5), '{"payment_type": 7, "tpep_pickup_datetime": "2024-01-01 00:00:00"}'),
        message(_at(2, 5), '{"payment_type": 1}'), message(_at(2, 5), "ping"),
    ]
    payments = spark.createDataFrame([(1, "Card"), (2, "Card")], "id int, name string")
    topic = spark.createDataFrame(rows, "arrival_ts timestamp_ntz, value binary")
    assert [tuple(r) for r in messages.late_messages(topic, payments).collect()] == [(dt.date(2024, 1, 2), "Card", 2)]


def test_collocations_never_span_lines(spark):
    lines = spark.createDataFrame([("a b b b",), ("a",), ("",), (None,), ("c a",)], "line string")
    found = {tuple(r) for r in text.word_collocations(lines).collect()}
    assert found == {("a", "b", 1, 0.5), ("b", "b", 2, 0.8), ("c", "a", 1, 1.0)}
