"""Reconciling the trip table with its topic: lost, doubled and foreign trips. All messages are made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tripmart.plans import reconciliation, warehouse
from tripmart.schemas import TRIP_COLUMNS
from tripmart.workspace import local_path

PAYLOADS = [
    '{"tpep_pickup_datetime": "2024-01-01 08:00:00", "pulocation_id": 5}',
    '{"tpep_pickup_datetime": "2024-01-01 08:00:00", "dolocation_id": 5}',  # differs from the first only in where the NULL is
    '{"tpep_pickup_datetime": "2024-01-02 08:00:00", "tip_amount": 0.0}',
    '{"tpep_pickup_datetime": "2024-01-02 08:00:00", "tip_amount": -0.0}',  # the same trip as the one before
    '{"tpep_pickup_datetime": "2024-01-03 08:00:00"}', "{}", "ping", None,
]


def _messages(spark, payloads):
    return spark.createDataFrame([(p and p.encode(),) for p in payloads], "value binary")


def _table(spark, tmp_path, payloads):
    table = warehouse.declare_partitioned_trips(spark, str(tmp_path / "store"))
    warehouse.load_all_partitions(table, reconciliation.topic_trips(_messages(spark, payloads)))
    return table


def _files(tmp_path, day):
    folder = local_path(str(tmp_path / "store" / "trip_part" / f"dt={day}"))
    return {name for name in os.listdir(folder) if name.endswith(".orc")}


def _counted(report):
    return Counter((r.tpep_pickup_datetime and r.tpep_pickup_datetime.day, r.pulocation_id, r.dolocation_id, r.n_topic, r.n_table)
                   for r in report.collect())


def _same_trips(spark, table, payloads):
    wanted = reconciliation.topic_trips(_messages(spark, payloads))
    return reconciliation.count_differences(wanted, spark.table(table)).isEmpty()


def test_lost_doubled_and_foreign_trips_are_mended(spark, tmp_path):
    foreign = '{"tpep_pickup_datetime": "2024-01-09 08:00:00"}'
    first, second, zero, minus_zero, third, nothing, *junk = PAYLOADS
    table = _table(spark, tmp_path, [second, second, zero, zero, third, third, foreign])
    untouched = _files(tmp_path, "2024-01-02")
    messages = _messages(spark, PAYLOADS)
    report = reconciliation.reconcile_load(spark, messages, table, str(tmp_path / "report"))
    assert _counted(report) == {
        (1, 5, None, 1, 0): 1, (1, None, 5, 1, 2): 1, (3, None, None, 1, 2): 1, (None, None, None, 1, 0): 1, (9, None, None, 0, 1): 1}
    assert _same_trips(spark, table, PAYLOADS) and _files(tmp_path, "2024-01-02") == untouched
    assert reconciliation.reconcile_load(spark, messages, table, str(tmp_path / "second")).isEmpty()


def test_trips_without_a_pickup_can_all_be_foreign(spark, tmp_path):
    table = _table(spark, tmp_path, ["{}", "{}", PAYLOADS[0]])
    report = reconciliation.reconcile_load(spark, _messages(spark, PAYLOADS[:1]), table, str(tmp_path / "report"))
    assert _counted(report) == {(None, None, None, 0, 2): 1} and spark.table(table).count() == 1


def test_a_trip_swapped_for_another_is_found(spark, tmp_path):
    table = _table(spark, tmp_path, PAYLOADS[:1])
    report = reconciliation.reconcile_load(spark, _messages(spark, PAYLOADS[1:2]), table, str(tmp_path / "report"))
    assert _counted(report) == {(1, 5, None, 0, 1): 1, (1, None, 5, 1, 0): 1}
    assert _same_trips(spark, table, PAYLOADS[1:2])


def test_other_tables_are_refused(spark, tmp_path):
    database = warehouse.create_database(spark, str(tmp_path / "other"))
    table = warehouse.declare_orc_table(spark, f"{database}.trip", f"({TRIP_COLUMNS[0]} STRING)", str(tmp_path / "other" / "trip"))
    with pytest.raises(ValueError, match="partitioned by dt"):
        reconciliation.reconcile_load(spark, _messages(spark, []), table, str(tmp_path / "report"))
