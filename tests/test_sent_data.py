"""How much the questions and loads send between tasks, and what is noted about exports."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from panelyze import sinks
from panelyze.operators.current import current_observations
from panelyze.plans import loads, observations
from panelyze.sources import sheets as sheet_source
from panelyze.sources import snapshots
from tables import page_body, record, sheet_schema, ts, write_pages, write_sheets

YEARS = [2019, 2020]
ROWS = [("a.csv", dt.date(2024, 1, 1), 4, "Alder", "AAA", "Output", "OUT", "1", "2"),
        ("b.csv", dt.date(2025, 1, 1), 4, "Alder", "AAA", "Output", "OUT", "..", "3"),
        ("b.csv", dt.date(2025, 1, 1), 5, None, None, "Output", "OUT", "7", "4"),
        ("b.csv", dt.date(2025, 1, 1), 6, "Acorn", None, "Output", "OUT", "7", "5")]


@pytest.fixture
def sheets(spark):
    return spark.createDataFrame(ROWS, sheet_schema(YEARS))


def exchanges(df) -> list[str]:
    df = df.select("*")  # a plan that has not run yet is printed once
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_current_values_send_lines_once(spark, sheets):
    found = current_observations(sheets)
    assert {(r.CountryCode, r.Year, int(r.Value), r.load_date.year, r.CountryName) for r in found.collect()} == {
        ("AAA", 2019, 1, 2024, "Alder"), ("AAA", 2020, 3, 2025, "Alder"), (None, 2019, 7, 2025, "Acorn"), (None, 2020, 5, 2025, "Acorn")}
    per_series = current_observations(sheets, named=False).groupBy("CountryCode", "IndicatorCode").agg(F.max("Year"))
    for df in (found, per_series, observations.release_values(sheets)):
        assert len(exchanges(df)) == 1 and "Year" not in exchanges(df)[0]


def test_first_version_of_a_bucketed_table_is_not_merged(spark, scratch_dir):
    rows = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    table = sinks.BucketedTable(spark, f"{scratch_dir}/first", ["k"], 8)
    table.merge(rows, lambda *_: pytest.fail("there is nothing to merge with"), 1, rows.schema)
    assert table.read(1, rows.schema).exceptAll(rows).isEmpty() and table.read(1, rows.schema).count() == 100
    assert sorted(table.manifest(1)) == list(range(8))


def test_values_are_sent_once_on_their_way_into_a_table(spark, sheets, scratch_dir, monkeypatch):
    write, plans = sinks.write_folders, []

    def noted(rows, *to):
        plans.append(rows.select("*")._jdf.queryExecution().executedPlan().toString())
        write(rows, *to)

    monkeypatch.setattr(sinks, "write_folders", noted)
    lines, cells = f"{scratch_dir}/lines", f"{scratch_dir}/cells"
    loads.merge_values_into(spark, current_observations(sheets, table=loads.current_value_table(spark, lines)), lines)
    loads.merge_observations_into(spark, sheet_source.observations(sheets), cells)
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    again = loads.merge_observations_into(spark, sheet_source.observations(sheets), cells)
    assert "REBALANCE" not in plans[2]
    expected = sorted(map(str, current_observations(sheets).select(*again.columns).collect()))
    for path in (lines, cells):
        assert sorted(map(str, loads.current_value_table(spark, path).read(schema=again.schema).collect())) == expected


def test_withdrawing_the_only_release_leaves_an_empty_table(spark, scratch_dir):
    write_sheets(spark, scratch_dir, [row for row in ROWS if row[0] == "b.csv"], YEARS)
    for _ in range(2):
        assert loads.release_withdrawal(spark, scratch_dir, f"{scratch_dir}/store", "2025-01-01").collect() == []


def test_answers_from_a_snapshot_share_its_panel(spark, scratch_dir):
    write_pages(spark, scratch_dir, [(1, 1, 1, ts(0), page_body(1, [record("AAA", "Alder")]))])
    write_sheets(spark, scratch_dir, [(*row[:6], "EC.OUT.TOTL.CD", *row[7:]) for row in ROWS], YEARS)
    answers = loads.snapshot_questions_run(spark, scratch_dir, f"{scratch_dir}/store", "2025-02-01")
    assert not [path for path in answers.inputFiles() if "/countryGDP" in path]
    assert {(r.Year, int(r.cumulative_sum)) for r in answers.where("question = 4").collect()} == {(2019, 1), (2020, 3)}


def test_exports_are_packed_and_types_follow_from_columns(spark, scratch_dir):
    rows = spark.sql("SELECT 1 AS i, 1.5BD AS d, DATE'2024-01-01' AS day, 5000000000 AS l, CAST(NULL AS INT) AS none, 'x' AS t")
    checked = []
    observe = type(rows).observe
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(rows), "observe", lambda df, name, *exprs: checked.extend(map(str, exprs)) or observe(df, name, *exprs))
        snapshots.write_csv(rows, f"{scratch_dir}/export")
    assert snapshots.read_types(spark, f"{scratch_dir}/export") == {"i": "int", "d": "double", "day": "date", "l": "double"}
    assert sum("cast" in text.lower() for text in checked) == 3  # only the long's text is looked at
    [path] = glob.glob(f"{scratch_dir}/export/*.csv.gz")
    with gzip.open(path, "rt") as file:
        assert file.read() == "i,d,day,l,none,t\n1,1.5,2024-01-01,5000000000,,x\n"


def test_exports_are_packed_at_the_fastest_level(spark, scratch_dir):
    rows = spark.range(0, 20_000, 1, 1).select(F.concat(F.lit("area "), F.col("id") % 977).alias("name"), F.col("id").cast("string").alias("id"))
    snapshots.write_csv(rows, f"{scratch_dir}/fast")
    rows.write.options(**snapshots._WRITE_OPTIONS | {"zlib.compress.level": "DEFAULT_COMPRESSION"}).csv(f"{scratch_dir}/tight")
    fast, tight = (os.path.getsize(glob.glob(f"{scratch_dir}/{name}/*.csv.gz")[0]) for name in ("fast", "tight"))
    assert fast > tight


def test_lines_of_checked_files_are_not_sent(spark, scratch_dir, monkeypatch):
    header = ("a.csv", dt.date(2024, 1, 1), 3, "Country Name", "Country Code", "Indicator Name", "Indicator Code", "2019", "2020")
    write_sheets(spark, scratch_dir, [header, *ROWS], YEARS)
    write, plans = sinks.write_folders, []

    def noted(rows, *to):
        plans.append(rows.select("*")._jdf.queryExecution().executedPlan().toString())
        write(rows, *to)

    monkeypatch.setattr(sinks, "write_folders", noted)
    with sinks.session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as with tables larger than that
        found = loads.checked_sheet_load(spark, scratch_dir, f"{scratch_dir}/store").collect()
    assert {(r.source_file, r.Year, int(r.Value)) for r in found} == {("a.csv", 2019, 1), ("a.csv", 2020, 2)}
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
