"""The stored daily mart against a full rebuild, with repeated and interrupted landings. All trips are made up."""

from __future__ import annotations

import os

import pytest

from tests.conftest import rows_of
from tripmart.plans import restatement
from tripmart.plans.mart import daily_aggregate
from tripmart.sources.files import read_trip_csv


def _line(vendor, day, payment, amount, tip):
    fields = [""] * 18
    fields[0], fields[1], fields[9], fields[16], fields[13] = vendor, day and f"{day} 08:00:00", payment, amount, tip
    return ",".join(fields)


FILES = {
    "a.csv": [_line("1", "2024-01-01", "1", "1.10", "0.10"), _line("1", "2024-01-01", "1", "2.20", ""), _line("", "2024-01-01", "1", "9", "9"),
              _line("1", "2024-01-05", "1", "5", "1")],
    "b.csv": [_line("1", "2024-01-01", "1", "-0.30", "0.25"), _line("2", "2024-01-02", "", "", ""), _line("2", "", "2", "7", "0")],
    "c.csv": [_line("2", "", "2", "1", ""), _line("1", "2024-01-02", "1", "4", "1")],
}


@pytest.fixture()
def landed(tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(["header", *lines, ""]))
    return tmp_path


def _files_of(store):
    return {os.path.join(folder, f) for folder, _, names in os.walk(store) for f in names}


def test_landings_add_up_to_a_full_rebuild(spark, landed):
    store = str(landed / "store")
    first = restatement.land_files(spark, store, str(landed / "a.csv"))
    assert {(str(r.dt), r.old_trips, r.new_trips, r.old_sum_amount, r.new_sum_amount) for r in first.collect()} == {
        ("2024-01-01", 0, 2, None, 3.3), ("2024-01-05", 0, 1, None, 5.0)}
    before = _files_of(store)
    second = restatement.land_files(spark, store, [str(landed / "a.csv"), str(landed / "b.csv")])
    got = {(str(r.dt), r.vendor_id, r.payment_type): tuple(r)[4:] for r in second.collect()}
    assert got == {
        ("2024-01-01", "1", 1): (2, 3, 3.3, 3.0, 0.1, 0.175), ("2024-01-02", "2", None): (0, 1, None, None, None, None),
        ("None", "2", 2): (0, 1, None, 7.0, None, 0.0)}
    assert before < _files_of(store)  # nothing that was stored has been rewritten
    restatement.land_files(spark, store, str(landed / "*.csv"))
    assert rows_of(restatement.stored_mart(spark, store)) == rows_of(daily_aggregate(read_trip_csv(spark, str(landed / "*.csv"))))


def test_landing_again_changes_nothing(spark, landed):
    store = str(landed / "store")
    restatement.land_files(spark, store, str(landed / "*.csv"))
    before = _files_of(store)
    assert restatement.land_files(spark, store, str(landed / "*.csv")).count() == 0
    assert _files_of(store) == before


def test_an_interrupted_landing_does_not_count(spark, landed):
    store = str(landed / "store")
    restatement.land_files(spark, store, str(landed / "a.csv"))
    parts = restatement.mergeable_parts(read_trip_csv(spark, str(landed / "b.csv")))
    parts.write.parquet(f"{store}/parts/landing=died")  # the job ended before it recorded its files
    assert rows_of(restatement.stored_mart(spark, store)) == rows_of(daily_aggregate(read_trip_csv(spark, str(landed / "a.csv"))))
    restatement.land_files(spark, store, str(landed / "*.csv"))
    assert rows_of(restatement.stored_mart(spark, store)) == rows_of(daily_aggregate(read_trip_csv(spark, str(landed / "*.csv"))))


def test_carriage_returns_belong_to_fields(spark, tmp_path):
    line = _line('"1\r2"', "2024-01-01", "1", "1", "1")[:-1] + ",2.5"
    (tmp_path / "x.csv").write_bytes(f"header\r\n{line}\r\n\r\n".encode())
    row, = read_trip_csv(spark, str(tmp_path)).collect()
    assert (row.vendor_id, row.payment_type, row.congestion_surcharge) == ("1\r2", 1, 2.5)
