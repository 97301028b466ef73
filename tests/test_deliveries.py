"""Every load sees what is delivered after its first run, and loads nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import types as T
from tables import header_row, page_body, record, sheet_schema, ts, write_pages, write_sheets
from test_archives import _zipped
from panelyze.plans import archives, loads, observations, panel
from panelyze.sources import archives as archive_source

CODE = "EC.OUT.TOTL.CD"
HEAD = '"Country Name","Country Code","Indicator Name","Indicator Code","2019",\r\n'


def _archives(spark, folder, *numbers):
    """Made-up downloads with one value and one note each; a negative number is a broken one."""
    rows = [(n, "u", dt.datetime(2024, 1, 1 + abs(n)), b"broken" if n < 0 else _zipped(
        API_x=HEAD + f'"A","AAA","I","C","{n}",\r\n',
        Metadata_Country_x=f'"Country Code","Region","IncomeGroup","SpecialNotes","TableName",\r\n"A{n}","","","","",\r\n')) for n in numbers]
    frame = pd.DataFrame(rows, columns=["archive_id", "url", "fetched_at", "content"])
    spark.createDataFrame(frame, "archive_id long, url string, fetched_at timestamp_ntz, content binary").write.mode("append").parquet(
        os.path.join(folder, "indicator_archives.parquet"))


def test_archives_that_come_later_are_added_and_others_not_opened_again(spark, scratch_dir, monkeypatch):
    store, opened = os.path.join(scratch_dir, "store"), []
    expand = archive_source.expand_archives
    monkeypatch.setattr(archive_source, "expand_archives", lambda new: opened.append(sorted(r[0] for r in new.select("archive_id").collect())) or expand(new))
    for numbers, held in (((1, -2), {1}), ((3, -4), {1, 3}), ((), {1, 3})):
        if numbers:
            _archives(spark, scratch_dir, *numbers)
        assert {r.archive_id for r in archives.archive_member_landing(spark, scratch_dir, store).collect()} == held
        assert sorted(r.Value for r in archives.archive_observation_load(spark, scratch_dir, store).collect()) == sorted(held)
        assert {r.CountryCode for r in archives.archive_area_notes_load(spark, scratch_dir, store).collect()} == {f"A{n}" for n in held}
    assert opened == [[-2, 1], [-4, 3]]
    assert {r.archive_id for r in archives.archive_table(spark, store, "archive_quarantine").rows(archives.BROKEN).collect()} == {-2, -4}


def test_next_day_answers_from_the_next_day_s_tables(spark, scratch_dir):
    store, years = os.path.join(scratch_dir, "store"), [2017, 2018]
    write_pages(spark, scratch_dir, [(1, 1, 1, ts(1), page_body(1, [record("AAA", "a")]))])
    write_sheets(spark, scratch_dir, [header_row("a.csv", dt.date(2024, 1, 1), 3, years), ("a.csv", dt.date(2024, 1, 1), 4, "A", "AAA", "I", CODE, "5", None)], years)
    answer = lambda day: sorted(map(tuple, loads.daily_snapshot_run(spark, scratch_dir, store, day).collect()))
    expected = lambda: sorted(map(tuple, panel.bottom_k_by_region(spark, scratch_dir).collect()))
    assert answer("2024-02-01") == expected() == [("North", "A", 5, 1)]
    files = {os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names}
    assert answer("2024-02-01") == expected()
    assert {os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names} == files  # a rerun writes nothing
    spark.createDataFrame([("b.csv", dt.date(2024, 2, 1), 4, "A", "AAA", "I", CODE, "9", "1")], sheet_schema(years)).write.mode("append").parquet(f"{scratch_dir}/indicator_sheets.parquet")
    late = page_body(1, [record("AAA", "a", region="South")])
    spark.createDataFrame([(2, 2, 1, ts(2), late)], "page_id bigint, run_id bigint, page int, fetched_at timestamp_ntz, body string").write.mode("append").parquet(f"{scratch_dir}/entity_pages.parquet")
    assert answer("2024-02-01") == answer("2024-02-02") == expected() == [("South", "A", 9, 1)]
