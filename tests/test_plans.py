"""The plans that run: sheets are unpivoted once, and values without names need no sort."""

from __future__ import annotations

import os

import pytest

from panelyze.plans import observations, panel


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text[text.index("Final Plan") : text.index("Initial Plan")]


@pytest.mark.parametrize("job", [panel.regional_totals, panel.region_share_of_total, panel.tier_output_share, observations.indicator_coverage])
def test_totals_read_the_sheets_once(spark, data_root, job):
    plan = final_plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert sum("FileScan" in line and "indicator_code" in line for line in plan.splitlines()) == 1
