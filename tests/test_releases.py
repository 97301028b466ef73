"""Snapshots of past releases and roll-up checks, worked out by hand on small tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tables import header_row, page_body, record, write_pages, write_sheets

from panelyze.plans import panel, releases

CODE = "EC.OUT.TOTL.CD"
FIRST, SECOND, THIRD = dt.date(2024, 1, 1), dt.date(2024, 6, 1), dt.date(2024, 12, 1)


def line(date, code, *cells, name="n"):
    return (f"{date}.csv", date, 4, name, code, "Output", CODE, *cells)


def at(date, hour=0):
    return dt.datetime.combine(date, dt.time(hour))


def test_snapshots_hold_what_was_known_at_each_release(spark, scratch_dir):
    sheets = [header_row("1.csv", FIRST, 3, [2019, 2020]), line(FIRST, "AAA", "1", None), line(FIRST, None, "5", None),
              line(SECOND, "AAA", "2", "3", name="b"), line(SECOND, "AAA", "2", "3", name="a"), header_row("3.csv", THIRD, 3, [2019, 2020])]
    write_sheets(spark, scratch_dir, sheets, [2019, 2020])
    pages = [(1, 1, 1, at(FIRST, 23), page_body(1, [record("AAA", "a", region="Old")])),
             (2, 2, 1, at(SECOND + dt.timedelta(1)), page_body(1, [record("AAA", "a", region="New"), record(None, "x")]))]
    write_pages(spark, os.path.join(scratch_dir), pages)
    store = os.path.join(scratch_dir, "store")
    got = releases.release_snapshot_backfill(spark, scratch_dir, store)
    first = {(FIRST, "AAA", 2019, "n", 1, FIRST, "Old"), (FIRST, None, 2019, "n", 5, FIRST, None)}
    second = {(SECOND, "AAA", 2019, "a", 2, SECOND, "Old"), (SECOND, "AAA", 2020, "a", 3, SECOND, "Old"), (SECOND, None, 2019, "n", 5, FIRST, None)}
    third = {(THIRD, *row[1:6], "New" if row[1] else None) for row in second}
    assert {tuple(row)[:7] for row in got.collect()} == first | second | third and got.count() == 8
    newest = {(r.CountryCode, r.Year, r.Value, r.CountryName) for r in got.where(got.release_date == THIRD).collect()}
    assert newest == {(r.CountryCode, r.Year, r.Value, r.CountryName) for r in panel.load_panel(spark, scratch_dir).collect()}

    # A later page and a revised value change the releases from then on, and only what is asked for is written.
    later = os.path.join(scratch_dir, "later")
    write_sheets(spark, later, [*sheets, line(THIRD, "AAA", "9", "3")], [2019, 2020])
    write_pages(spark, later, [*pages, (3, 3, 1, at(THIRD), page_body(1, [record("AAA", "a", region="Newest")]))])
    again = releases.release_snapshot_backfill(spark, later, store, [THIRD])
    assert {tuple(row)[:7] for row in again.where(again.release_date != THIRD).collect()} == first | second
    assert {(r.Year, r.Value, r.Region) for r in again.where(again.release_date == THIRD).collect() if r.CountryCode} == {
        (2019, 9, "Newest"), (2020, 3, "Newest")}


def test_rollups_are_held_against_their_members(spark, scratch_dir):
    entities = [record("AAA", "a", region="North ", tier="Low income"), record("BBB", "b", region=None, tier="Low income"),
                record("CCC", "c", region="South", tier="High income"), record("LIC", "Low income", region="Aggregates", tier="Aggregates"),
                record("NOR", "North (all income levels)", region="Aggregates", tier="Aggregates"),
                record("SOU", "South (all income levels)", region="Aggregates", tier="Aggregates"),
                record("WLD", "World", region="Aggregates", tier="Aggregates")]
    write_pages(spark, scratch_dir, [(1, 1, 1, at(FIRST), page_body(1, entities))])
    lines = [line(FIRST, "AAA", "10", "10"), line(FIRST, "BBB", "30", None), line(FIRST, "LIC", "50", "9"), line(FIRST, "NOR", "10", None),
             line(FIRST, "SOU", "7", None), line(FIRST, "WLD", "99", "99")]
    write_sheets(spark, scratch_dir, lines, [2019, 2020])
    got = {(r.id, r.kind, r.Year): (r.name, r.reported, r.areas, r.total, r.difference_pct) for r in releases.rollup_reconciliation(spark, scratch_dir).collect()}
    assert got == {("LIC", "income", 2019): ("Low income", 50, 2, Decimal(40), 25.0), ("LIC", "income", 2020): ("Low income", 9, 1, Decimal(10), -10.0),
                   ("NOR", "region", 2019): ("North (all income levels)", 10, 1, Decimal(10), 0.0),
                   ("SOU", "region", 2019): ("South (all income levels)", 7, 0, None, None)}
