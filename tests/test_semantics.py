"""Golden tests on small handmade tables for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelyze.functions.cells import cell_value, compat_measure
from panelyze.operators.current import current_entities
from panelyze.operators.prefix import running_sum
from panelyze.plans import entities, loads, observations, panel
from panelyze.sources import feed as feed_source
from oracle import diff_rows
from tables import header_row, page_body, record, ts, write_pages, write_sheets

D = decimal.Decimal


def test_page_classification(spark):
    # Made-up feed bodies, including broken ones.
    bodies = [
        page_body(1, [record("A", "Alder")]),
        page_body(2, None),
        '[{"message": "error"}]',
        '[{"page": 1}, [{"id": "A"',
        "not json",
        None,
        '[[1], [{"id": "B"}]]',
        '[{"page": 1}, {"id": "B"}]',
        '[{"page": 1}, [], 3]',
        '[{"page": 1}, []]',
    ]
    rows = [(i, 1, 1, ts(i), b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id bigint, run_id bigint, page int, fetched_at timestamp_ntz, body string")
    got = {r["page_id"]: (r["status"], r["records"]) for r in feed_source.page_validation(pages).collect()}
    assert got == {0: ("valid", 1), 1: ("valid", 0), 2: ("bad", None), 3: ("bad", None), 4: ("bad", None),
                   5: ("bad", None), 6: ("bad", None), 7: ("bad", None), 8: ("bad", None), 9: ("valid", 0)}


def test_current_entity_tie_breaks(spark, scratch_dir):
    rows = [
        (1, 1, 1, ts(1), page_body(1, [record("A", "old")])),
        (2, 1, 2, ts(2), page_body(2, [record("A", "first in page"), record("A", "last in page")])),
        (3, 2, 1, ts(2), page_body(1, [record("B", "smaller page id")])),
        (4, 2, 1, ts(2), page_body(1, [record("B", "larger page id", admin=False)])),
        (5, 2, 1, ts(9), '[{"page": 1}, [{"id": "A", "name": "bad page"'),
    ]
    write_pages(spark, scratch_dir, rows)
    got = {r["id"]: r for r in entities.load_current_entities(spark, scratch_dir).collect()}
    assert got["A"]["name"] == "last in page"
    assert got["B"]["name"] == "larger page id"
    assert got["B"]["adminregionvalue"] is None
    assert entities.entity_row_count(spark, scratch_dir).first()["row_count"] == 2


def test_values_are_kept_as_sent(spark, scratch_dir):
    # Made-up names with trailing spaces, quotes and non-ASCII text.
    rows = [(1, 1, 1, ts(1), page_body(1, [record("A", 'Nišava "Q", Ltd ', region="South ", lon="")]))]
    write_pages(spark, scratch_dir, rows)
    r = entities.load_current_entities(spark, scratch_dir).first()
    assert r["name"] == 'Nišava "Q", Ltd ' and r["regionvalue"] == "South " and r["longitude"] == ""


@pytest.mark.parametrize("raw, expected", [
    (" 12.5 ", D("12.5000")), ("-3", D("-3.0000")), ("1.00005", D("1.0001")), ("-1.00005", D("-1.0001")),
    ("..", None), ("NA", None), ("", None), ("1.", None), ("1e5", None), ("+5", None), ("1,5", None),
    (None, None),
])
def test_cell_values(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "raw string").select(cell_value("raw").alias("v")).first()["v"]
    assert got == expected


def test_compat_cast(spark):
    df = spark.createDataFrame([(D("16777217"),), (D("2500000000000"),), (D("123456789012.34"),), (D("0.1"),)],
                               "v decimal(38,4)")
    got = df.select(compat_measure("v", 4).alias("v4"), compat_measure("v", 0).alias("v0")).collect()
    assert [(r["v4"], r["v0"]) for r in got] == [
        (D("16777216.0000"), D("16777216")), (None, D("2499999956992")), (D("123456790528.0000"), D("123456790528")),
        (D("0.1000"), D("0"))]


def _panel_tables(spark, folder):
    years = [2016, 2017, 2018]
    pages = [(1, 1, 1, ts(1), page_body(1, [
        record("AAA", "Alder", "North", "High income"), record("BBB", "Birch", "North", "High income"),
        record("CCC", "Cedar", "North", "Low income"), record("DDD", "Dogwood", "North", "Upper middle income"),
        record("EEE", "Elm", "North", "Lower middle income"), record("FFF", "Fir", "South ", "High income"),
        record("GGG", "Ginkgo", "East", "Low income")]))]
    write_pages(spark, folder, pages)
    f, d = "API_EC.OUT.TOTL.CD.csv", dt.date(2024, 1, 1)
    code, name = "EC.OUT.TOTL.CD", "Output"
    sheet_rows = [
        (f, d, 1, "Data Source", None, None, None, None, None, None),
        header_row(f, d, 3, years),
        (f, d, 4, "Alder", "AAA", name, code, "100", "200", "2500000000000"),
        (f, d, 5, "Birch", "BBB", name, code, "0", "30", "60"),
        (f, d, 6, "Cedar", "CCC", name, code, "8", "10", ""),
        (f, d, 7, "Dogwood", "DDD", name, code, "..", "30", "16777217"),
        (f, d, 8, "Elm", "EEE", name, code, "40", "20", "25"),
        (f, d, 9, "Fir", "FFF", name, code, "50", None, "75"),
        (f, d, 10, "Zelkova", "ZZZ", name, code, None, "5", "NA"),
    ]
    write_sheets(spark, folder, sheet_rows, years)


def test_panel_questions_on_golden_tables(spark, scratch_dir):
    _panel_tables(spark, scratch_dir)
    assert sorted(r[0] for r in entities.leading_region(spark, scratch_dir).collect()) == ["North"]
    assert sorted(r[0] for r in entities.leading_region_by_share(spark, scratch_dir).collect()) == ["South "]
    bottom = {(r["CountryName"], r["ranking"]) for r in panel.bottom_k_by_region(spark, scratch_dir).collect()}
    assert bottom == {("Cedar", 1), ("Elm", 2), ("Birch", 3), ("Dogwood", 3)}
    running = panel.regional_running_totals(spark, scratch_dir).where("Year = 2017 AND region = 'North'")
    assert [(r["CountryName"], r["running_sum"]) for r in running.orderBy("running_sum").collect()] == [
        ("Cedar", D("10")), ("Elm", D("30")), ("Dogwood", D("60")), ("Alder", D("260")), ("Birch", D("290"))]
    growth = {(r["Country"], r["Year"]): r["PercChange"] for r in panel.period_growth(spark, scratch_dir).collect()}
    assert growth[("Birch", 2018)] == pytest.approx(100.0) and growth[("Birch", 2017)] is None
    assert growth[("Fir", 2018)] == pytest.approx(50.0)
    consecutive = {(r["Country"], r["Year"]): r["PercChange"]
                   for r in panel.period_growth_consecutive(spark, scratch_dir).collect()}
    assert consecutive[("Fir", 2018)] is None
    metric = entities.low_income_metric(spark, scratch_dir).first()
    assert metric["answer"] == "2"
    by_region = {r["Region"]: r["answer"] for r in entities.low_income_metric_by_region(spark, scratch_dir).collect()}
    assert by_region == {"East": "1", "North": "1"}
    gaps = observations.series_gaps(spark, scratch_dir).collect()
    assert [(r["CountryCode"], r["Year"], r["prev_year"], r["next_year"]) for r in gaps] == [("FFF", 2017, 2016, 2018)]
    orphans = observations.orphan_observations(spark, scratch_dir).collect()
    assert [(r["CountryCode"], r["observations"]) for r in orphans] == [("ZZZ", 1)]
    bad = {(r["CountryCode"], r["Year"], r["raw"]) for r in observations.unparsable_cells(spark, scratch_dir).collect()}
    assert bad == {("CCC", 2018, ""), ("DDD", 2016, ".."), ("ZZZ", 2018, "NA")}


def test_current_observation_prefers_latest_release_then_largest_value(spark, scratch_dir):
    years = [2020]
    code = "EC.OUT.TOTL.CD"
    rows = [
        ("a.csv", dt.date(2024, 1, 1), 4, "Old", "AAA", "Output", code, "5"),
        ("b.csv", dt.date(2025, 1, 1), 4, "Zed", "AAA", "Output", code, "7"),
        ("c.csv", dt.date(2025, 1, 1), 4, "Ann", "AAA", "Output", code, "7"),
        ("c.csv", dt.date(2025, 1, 1), 5, "Ann", "AAA", "Output", code, "6"),
    ]
    write_sheets(spark, scratch_dir, rows, years)
    got = loads.observation_release_merge(spark, scratch_dir, store_dir=os.path.join(scratch_dir, "store")).collect()
    assert [(r["Value"], r["load_date"], r["CountryName"]) for r in got] == [(D("7"), dt.date(2025, 1, 1), "Ann")]
    revisions = observations.observation_revisions(spark, scratch_dir).collect()
    assert [(r["old_value"], r["new_value"], r["change_pct"]) for r in revisions] == [(D("5"), D("7"), 40.0)]


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_running_sum_matches_single_window_for_any_slicing(spark, slices):
    rows = [("hot" if i % 3 else (None if i % 2 else "cold"), i % 4, f"n{i:03d}", D(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, y int, name string, v decimal(38,4)")
    order = [F.col("name").asc_nulls_first()]
    got = running_sum(df, ["g", "y"], order, "v", "run", slices=slices)
    window = Window.partitionBy("g", "y").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(window))
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_dimension_merge_is_order_free_and_idempotent(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(source, "entity_pages.parquet"))
    path = os.path.join(scratch_dir, "dim")
    runs = sorted(r[0] for r in pages.select("run_id").distinct().collect())
    for run in reversed(runs):
        loads.merge_pages_into_dimension(spark, pages.where(F.col("run_id") == run), path)
    again = loads.merge_pages_into_dimension(spark, pages.where(F.col("run_id") == runs[0]), path)
    expected = current_entities(pages, with_source=True)
    assert not diff_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])


def test_load_once_skips_second_run(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    first = loads.entity_feed_load(spark, source, scratch_dir).count()
    stamp = os.path.getmtime(os.path.join(scratch_dir, "entity_staging"))
    second = loads.entity_feed_load(spark, source, scratch_dir).count()
    assert first == second and os.path.getmtime(os.path.join(scratch_dir, "entity_staging")) == stamp


def test_incremental_load_resumes_after_stop(spark, data_root, scratch_dir, monkeypatch):
    from panelyze import sinks
    source = os.path.join(data_root, "odd")
    store = os.path.join(scratch_dir, "inc")
    commit = sinks.VersionedTable.write

    def stop_at_third(table, df, version):
        if version == 3:
            raise InterruptedError("stopped")
        commit(table, df, version)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(sinks.VersionedTable, "write", stop_at_third)
        loads.incremental_sheet_load(spark, source, store, files_per_batch=20)
    partial = loads.read_incremental_table(spark, sinks.VersionedTable(spark, f"{store}/sheet_ledger"))
    full = loads.incremental_sheet_load(spark, source, store, files_per_batch=20)
    fresh = loads.incremental_sheet_load(spark, source, os.path.join(scratch_dir, "one"))
    assert partial.count() < full.count()
    assert not diff_rows([tuple(r) for r in full.collect()], [tuple(r) for r in fresh.collect()])
    keys = full.groupBy("source_file", "load_date", "line_no", "Year").count()
    assert keys.where("count > 1").count() == 0


def test_snapshot_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up awkward values: null beside empty, spaces, quotes, commas, line breaks, non-ASCII, 'NA'.
    rows = [(1, 1, 1, ts(1), page_body(1, [
        record("A", 'He said "hi", then\nleft', region=" padded ", lon=""),
        record("B", "NA", region="Ünïcode", lon=None),
    ]))]
    write_pages(spark, scratch_dir, rows)
    write_sheets(spark, scratch_dir, [header_row("f.csv", dt.date(2024, 1, 1), 1, [2020])], [2020])
    root = os.path.join(scratch_dir, "export")
    counts = {r["table_name"]: r["rows"] for r in loads.snapshot_export(spark, scratch_dir, root, "2024-05-01").collect()}
    assert counts == {"country": 2, "countryGDP": 0}
    back = loads.snapshot_reread(spark, scratch_dir, root, "2024-05-01")
    want = entities.load_current_entities(spark, scratch_dir)
    assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])
    assert spark.sql("SELECT count(*) FROM country").first()[0] == 2
    # A second export of the same date replaces it; the old one is moved aside.
    loads.snapshot_export(spark, scratch_dir, root, "2024-05-01")
    assert os.listdir(os.path.join(root, "2024", "05")) == ["01"]


def test_approximate_answers_stay_within_bounds(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    approx = {(r[0], r[1]): r[2] for r in observations.approx_series_count(spark, source).collect()}
    from panelyze.sources import sheets
    obs = sheets.observations(spark.read.parquet(os.path.join(source, "indicator_sheets.parquet")))
    exact = {(r[0], r[1]): r[2] for r in obs.groupBy("IndicatorCode", "load_date").agg(
        F.count_distinct("CountryCode")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    joined = panel.load_enriched(spark, source)
    quant = panel.tier_value_quantiles(spark, source).collect()
    groups = {}
    for r in joined.select("incomeLevelvalue", "Year", F.col("Value").cast("double")).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for q in quant:
        values = sorted(groups[(q["IncomeLevel"], q["Year"])])
        n = len(values)
        assert q["areas"] == n
        for p, got in ((0.5, q["p50"]), (0.9, q["p90"])):
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(pos - p * n) <= slack for pos in positions), (q, p)


def test_checked_load_refuses_files_with_bad_headers(spark, scratch_dir):
    from panelyze import sinks
    years = [2019, 2020]
    d, code = dt.date(2024, 1, 1), "EC.OUT.TOTL.CD"
    bad_header = ("bad.csv", d, 3, "Country Name", "Country Code", "Indicator Name", "Indicator Code", "2019", "2021")
    rows = [header_row("good.csv", d, 3, years), ("good.csv", d, 4, "A", "AAA", "Output", code, "1", "2"),
            bad_header, ("bad.csv", d, 4, "B", "BBB", "Output", code, "3", "4"),
            ("none.csv", d, 4, "C", "CCC", "Output", code, "5", "6")]
    write_sheets(spark, scratch_dir, rows, years)
    store = os.path.join(scratch_dir, "store")
    loaded = loads.checked_sheet_load(spark, scratch_dir, store)
    assert {r["source_file"] for r in loaded.collect()} == {"good.csv"}
    refused = sinks.VersionedTable(spark, os.path.join(store, "refused_sheet_files")).read().collect()
    assert {(r["source_file"], r["header_lines"]) for r in refused} == {("bad.csv", 1), ("none.csv", 0)}
    checks = {r["source_file"]: r["header_ok"] for r in observations.sheet_header_check(spark, scratch_dir).collect()}
    assert checks == {"good.csv": True, "bad.csv": False, "none.csv": False}


def test_bucketed_merge_rewrites_only_touched_buckets(spark, data_root, scratch_dir):
    from panelyze.sources import sheets
    source = os.path.join(data_root, "sf0.001")
    obs = sheets.observations(spark.read.parquet(os.path.join(source, "indicator_sheets.parquet")))
    path = os.path.join(scratch_dir, "current")
    first = obs.where(F.col("load_date") < F.lit("2025-01-01"))
    loads.merge_observations_into(spark, first, path)
    one_indicator = obs.where((F.col("load_date") >= F.lit("2025-01-01"))
                              & (F.col("IndicatorCode") == "EC.OUT.TOTL.CD"))
    final = loads.merge_observations_into(spark, one_indicator, path)
    table = loads.current_value_table(spark, path)
    before, after = table.manifest(1), table.manifest(2)
    areas = [r[0] for r in one_indicator.select("CountryCode").distinct().collect()]
    assert 1 < len([b for b in after if before.get(b) != after[b]]) <= len(areas)  # a busy indicator is spread by area
    one_line = one_indicator.where(F.col("CountryCode") == areas[0])
    assert one_line.count() > 1
    loads.merge_observations_into(spark, one_line, path)
    assert len([b for b, folder in table.manifest(3).items() if after.get(b) != folder]) == 1
    expected = loads.merge_current_values(spark.createDataFrame([], final.schema), first.unionByName(one_indicator))
    assert not diff_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_flatten_and_clean_names(spark):
    from panelyze.operators.columns import clean_column_names, flatten_structs
    df = spark.createDataFrame([(1, (("x", 2), "y"), None)],
                               "k int, a struct<b: struct<c: string, d: int>, e: string>, m struct<n: string>")
    flat = flatten_structs(df)
    assert flat.columns == ["k", "a.b.c", "a.b.d", "a.e", "m.n"]
    assert tuple(flat.first()) == (1, "x", 2, "y", None)
    assert clean_column_names(flat).columns == ["k", "abc", "abd", "ae", "mn"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, AB int")
    with pytest.raises(ValueError):
        clean_column_names(clash)
