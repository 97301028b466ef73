"""Answers about economic output against rows worked out by hand, order included."""

from __future__ import annotations

import datetime as dt
import inspect
import os
from decimal import Decimal

import pytest

from panelyze.operators.current import StoredTables
from panelyze.plans import entities, loads, panel
from tables import page_body, record, ts, write_pages, write_sheets

YEARS = [2015, 2016, 2017, 2018]


@pytest.fixture()
def source(spark, scratch_dir) -> str:
    """Two regions; C has no value for 2016, D ends in a line break, E is not in the feed."""
    write_pages(spark, scratch_dir, [(1, 1, 1, ts(1), page_body(1, [
        record("A", "a", "North", "High income"), record("B", "b", "North", "Low income"),
        record("C", "c", "South", "Low income"), record("D", "d", "South", "High income")]))])
    cells = {"A": ("1", "2", "10", "20"), "B": ("5", "5", "5.4", "4"), "C": ("8", None, "5.5", "6"),
             "D": ("1", "1", "7\n", "0"), "E": ("2", "1", "1", "..")}
    write_sheets(spark, scratch_dir, [("f.csv", dt.date(2024, 1, 1), i, f"{code}-land", code, "Output", "EC.OUT.TOTL.CD", *values)
                                      for i, (code, values) in enumerate(cells.items())], YEARS)
    return scratch_dir


def test_regional_totals_in_order(spark, source):
    got = [tuple(r) for r in panel.regional_totals(spark, source).collect()]
    assert got == [
        (2017, "North", "High income", "A-land", Decimal("15.4")), (2017, "North", "Low income", "B-land", Decimal("15.4")),
        (2017, "South", "Low income", "C-land", Decimal("5.5")), (2018, "North", "High income", "A-land", Decimal("24")),
        (2018, "South", "High income", "D-land", Decimal("6")), (2018, "North", "Low income", "B-land", Decimal("24")),
        (2018, "South", "Low income", "C-land", Decimal("6"))]


def test_period_growth_in_order(spark, source):
    got = [(r.CountryCode, r.Year, r.PercChange and round(r.PercChange, 6)) for r in panel.period_growth(spark, source).collect()]
    assert got == [("A", 2015, None), ("A", 2016, 100), ("A", 2017, 400), ("A", 2018, 100),
                   ("B", 2015, None), ("B", 2016, 0), ("B", 2017, 8), ("B", 2018, round(-140 / 5.4, 6)),
                   ("C", 2015, None), ("C", 2017, -31.25), ("C", 2018, round(50 / 5.5, 6)),
                   ("D", 2015, None), ("D", 2016, 0), ("D", 2018, -100), ("E", 2015, None), ("E", 2016, -50), ("E", 2017, 0)]


def test_smallest_economies_from_raw_tables_and_from_the_daily_run(spark, source):
    want = {("North", "B-land", 5, 1), ("North", "A-land", 10, 2), ("South", "C-land", 6, 1)}
    assert {tuple(r) for r in panel.bottom_k_by_region(spark, source).collect()} == want
    store = os.path.join(source, "store")
    for _ in range(2):  # the second run finds everything stored
        assert {tuple(r) for r in loads.daily_snapshot_run(spark, source, store, "2024-05-01").collect()} == want


def test_largest_economies_keep_ties(spark, source):
    got = {(r.Region, r.CountryCode, r.ranking) for r in panel.top_k_by_region_year(spark, source, k=1).where("Year = 2016").collect()}
    assert got == {("North", "B", 1), ("South", "D", 1)}


def test_scan_reads_only_the_years_asked_for(spark, source):
    plan = panel.bottom_k_by_region(spark, source, year=2017)._jdf.queryExecution().optimizedPlan().toString()
    assert "y2017" in plan and "y2016" not in plan.split("Relation")[0]
    physical = panel.bottom_k_by_region(spark, source, year=2017)._jdf.queryExecution().executedPlan().toString()
    assert any("y2017" in line for line in physical.splitlines()) and "y2018:string" not in physical


QUESTIONS = [job for module in (entities, panel) for name, job in inspect.getmembers(module, inspect.isfunction)
             if job.__module__ == module.__name__ and not name.startswith(("_", "load_")) and list(inspect.signature(job).parameters)[:2] == ["spark", "source_dir"]]


@pytest.mark.parametrize("question", QUESTIONS, ids=lambda job: job.__name__)
def test_stored_tables_give_the_answers_of_raw_ones(spark, source, question):
    stored = StoredTables(entities.load_current_entities(spark, source), panel.load_panel(spark, source))
    assert sorted(map(repr, question(spark, stored).collect())) == sorted(map(repr, question(spark, source).collect()))


def test_all_questions_from_one_snapshot(spark, source):
    store = os.path.join(source, "store")
    exact = loads.snapshot_questions_run(spark, source, store, "2024-05-01", numeric="exact").collect()
    assert [sum(r.question == n for r in exact) for n in range(1, 7)] == [0, 2, 2, 7, 17, 3]
    assert {(r.Region, r.CountryName, r.GDPValue, r.ranking) for r in exact if r.question == 6} == {
        ("North", "B-land", 5, 1), ("North", "A-land", 10, 2), ("South", "C-land", 6, 1)}
    lossy = loads.snapshot_questions_run(spark, source, store, "2024-05-01").collect()
    assert {r.GDPValue for r in lossy if (r.question, r.CountryCode, r.Year) == (5, "B", 2017)} == {Decimal("5.4000")}
