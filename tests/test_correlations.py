"""Correlations between indicators, against values worked out plainly in Python."""

from __future__ import annotations

import datetime as dt
import statistics
from itertools import combinations

import pytest
from tables import header_row, write_sheets

from panelyze.plans import observations

DAY, YEARS = dt.date(2024, 1, 1), [2018, 2019, 2020]


def test_correlations_use_points_that_both_indicators_have(spark, scratch_dir):
    cells = {("AAA", "X"): (1, 2, 4), ("AAA", "Y"): (10, 21, 39), ("BBB", "X"): (5, None, 9), ("BBB", "Y"): (-3, 8, 2),
             ("AAA", "flat"): (7, 7, 7), ("BBB", "once"): (None, None, 6), ("CCC", "alone"): (1, 2, 3),
             ("AAA", "large"): (90000000000001, 90000000000002, 90000000000004), (None, "X"): (1, 50, 3), (None, "Y"): (9, 1, 70)}
    lines = [("1.csv", DAY, 4 + i, "n", area, "i", code, *(None if v is None else str(v) for v in values))
             for i, ((area, code), values) in enumerate(cells.items())]
    write_sheets(spark, scratch_dir, [header_row("1.csv", DAY, 3, YEARS), *lines, lines[0]], YEARS)

    expected = {}
    for a, b in combinations(sorted({code for _, code in cells}), 2):
        points = [(x, y) for (area, code), values in cells.items() if code == a and area and (area, b) in cells
                  for x, y in zip(values, cells[area, b], strict=True) if None not in (x, y)]
        if points:
            x, y = zip(*points, strict=True)
            x, y = [v - x[0] for v in x], [v - y[0] for v in y]  # whole numbers: exact, also where values are large
            varied = len(set(x)) > 1 and len(set(y)) > 1
            expected[a, b] = len(points), pytest.approx(statistics.correlation(x, y), abs=1e-9) if varied else None
    got = {(r.IndicatorA, r.IndicatorB): (r.points, r.correlation) for r in observations.indicator_correlations(spark, scratch_dir).collect()}
    assert got == expected and got["X", "flat"] == (3, None) and got["X", "large"][1] == pytest.approx(1, abs=1e-9)
