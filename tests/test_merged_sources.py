"""Jobs that bring several deliveries together, worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest
from tables import page_body, record, sheet_schema, ts, write_pages, write_sheets
from test_archives import _zipped
from test_backlog import latest

from panelyze.operators.current import current_observations
from panelyze.plans import backlog, loads, observations
from panelyze.sources import snapshots

CODE = "EC.OUT.TOTL.CD"


def test_unified_table_takes_the_later_source(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    values, *_ = latest(source)
    want = {(r.CountryCode, r.IndicatorCode, r.Year): (r.Value, r.CountryName, r.load_date, None)
            for r in current_observations(spark.read.parquet(f"{source}/indicator_sheets.parquet")).collect()}
    for key, (value, name, fetched, download) in values.items():
        if key not in want or fetched.date() >= want[key][2]:
            want[key] = (value, name, fetched.date(), download)
    for _ in range(2):
        got = backlog.unified_observation_load(spark, source, scratch_dir).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_withdrawn_release_gives_way_and_comes_back(spark, scratch_dir):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [("a.csv", first, 4, "A", "AAA", "I", CODE, "1", "2"), ("b.csv", second, 4, "A", "AAA", "I", CODE, "9", None),
            ("b.csv", second, 5, "N", None, "I", CODE, "7", "8"), ("a.csv", first, 5, "N", None, "I", CODE, "6", None)]
    write_sheets(spark, scratch_dir, rows, [2019, 2020])
    store = os.path.join(scratch_dir, "store")
    held = lambda date: sorted((str(r.CountryCode), r.Year, r.Value, r.load_date) for r in loads.release_withdrawal(spark, scratch_dir, store, date).collect())
    without_second = [("AAA", 2019, 1, first), ("AAA", 2020, 2, first), ("None", 2019, 6, first)]
    assert held(None) == held(second) == without_second
    assert held(first) == [("AAA", 2019, 9, second), ("None", 2019, 7, second), ("None", 2020, 8, second)]
    assert held("2020-01-01") == [("AAA", 2019, 9, second), ("AAA", 2020, 2, first), ("None", 2019, 7, second), ("None", 2020, 8, second)]


def test_missed_pages_and_downloads(spark, scratch_dir):
    # Made-up crawls: run 1 announces 4 pages, run 2 gives its count as text, run 3 has no valid page.
    write_pages(spark, scratch_dir, [
        (1, 1, 1, ts(1), page_body(1, [], pages=4)), (2, 1, 2, ts(2), "[cut"), (3, 1, 2, ts(3), page_body(2, [], pages=2)), (4, 1, 3, ts(4), "[cut"),
        (5, 1, 3, ts(5), "[cut"), (6, 2, 1, ts(6), '[{"pages": "9"}, null]'), (7, 3, 5, ts(7), None)])
    sound = _zipped(API_x='"Country Name",\r\n')
    frame = pd.DataFrame([(1, "mended", ts(1), b"broken"), (2, "mended", ts(2), sound), (3, "lost", ts(2), sound), (4, "lost", ts(2), b"broken")],
                         columns=["download_id", "url", "fetched_at", "content"])
    spark.createDataFrame(frame, "download_id long, url string, fetched_at timestamp_ntz, content binary").write.parquet(f"{scratch_dir}/archive_backlog.parquet")
    got = backlog.missed_fetches(spark, scratch_dir, os.path.join(scratch_dir, "store")).collect()
    assert {tuple(r) for r in got} == {("page", 1, 3, None, ts(5)), ("page", 1, 4, None, None), ("page", 3, 5, None, ts(7)), ("archive", None, None, "lost", ts(2))}


def test_profiles_hold_the_latest_value_of_each_indicator(spark, scratch_dir):
    write_pages(spark, scratch_dir, [(1, 1, 1, ts(1), page_body(1, [record("AAA", "a"), record("BBB", "b"), record(None, "c")]))])
    date = dt.date(2024, 1, 1)
    write_sheets(spark, scratch_dir, [("a.csv", date, 4, "A", "AAA", "I", "Z", "1", "2"), ("a.csv", date, 5, "A", "AAA", "I", "B", "3", None),
                                      ("a.csv", date, 6, "N", None, "I", "B", "3", None)], [2019, 2020])
    spark.createDataFrame([("B", "Name", "n", None)], "INDICATOR_CODE string, INDICATOR_NAME string, SOURCE_NOTE string, SOURCE_ORGANIZATION string").write.parquet(
        f"{scratch_dir}/indicator_catalog.parquet")
    spark.createDataFrame([("f", date, "AAA", None, None, "note", None)], "source_file string, load_date date, country_code string, region string, "
                          "income_group string, special_notes string, table_name string").write.parquet(f"{scratch_dir}/area_notes.parquet")
    got = {r.name: (r.id, r.Region, r.SpecialNotes, [tuple(i) for i in r.indicators]) for r in observations.entity_profiles(spark, scratch_dir).collect()}
    assert got == {"a": ("AAA", "North", "note", [("B", "Name", 2019, Decimal(3)), ("Z", None, 2020, Decimal(2))]), "b": ("BBB", "North", None, []),
                   "c": (None, "North", None, [])}


@pytest.mark.parametrize("noted", [True, False])
def test_inferred_snapshot_equals_the_exported_rows(spark, scratch_dir, monkeypatch, noted):
    # Made-up rows: codes that look like numbers, and text that needs quoting.
    date = dt.date(2024, 1, 1)
    rows = [("1.csv", date, 4, "A, \"b\"\n", "007", "1", CODE, "1.23456", "-2"), ("1.csv", date, 5, None, "", "2", "3", "12345678901234567.5", None)]
    spark.createDataFrame(rows, sheet_schema([2019, 2020])).write.parquet(f"{scratch_dir}/indicator_sheets.parquet")
    looked, read = [], snapshots.read_csv
    monkeypatch.setattr(snapshots, "read_csv", lambda *args, **options: looked.append(options.get("infer", False)) or read(*args, **options))
    if not noted:
        monkeypatch.setattr(snapshots, "read_types", lambda *_: None)
    got = loads.inferred_snapshot_scan(spark, scratch_dir, f"{scratch_dir}/export", "2024-05-01")
    assert looked == ([False] if noted else [True, False])
    assert dict(got.dtypes) | {"Year": "int", "line_no": "int", "Value": "double", "load_date": "date"} == dict(got.dtypes)
    assert {tuple(r) for r in got.collect()} == {
        ("A, \"b\"\n", "007", "1", CODE, 2019, 1.2346, date, "1.csv", 4), ("A, \"b\"\n", "007", "1", CODE, 2020, -2.0, date, "1.csv", 4),
        (None, "", "2", "3", 2019, 12345678901234567.5, date, "1.csv", 5)}
