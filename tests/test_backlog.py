"""The backlog's merged tables against a plain reading of every download in order."""

from __future__ import annotations

import csv
import io
import os
import zipfile
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from panelyze.plans import backlog
from panelyze.sources.archives import INDICATOR_FIELDS
from test_archives import NUMBER


def latest(source: str):
    """Values, notes and indicators by key; later downloads overwrite earlier ones."""
    values, notes, indicators = {}, {}, {}
    table = pd.read_parquet(os.path.join(source, "archive_backlog.parquet")).sort_values(["fetched_at", "download_id"])
    for row in table.itertuples():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content))
            texts = {name: archive.read(name).decode("utf-8-sig") for name in archive.namelist()}
        except Exception:  # whatever is wrong with a download, it gives nothing
            continue
        at = (row.fetched_at.to_pydatetime(), row.download_id)
        for name, text in texts.items():
            lines = [line for line in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if any(f is not None for f in line)]
            if name.startswith("API_"):
                start = next(i for i, line in enumerate(lines) if line[0] == "Country Name")
                for line in lines[start + 1 :]:
                    for year, cell in zip(lines[start][4:], line[4:], strict=False):
                        if year and NUMBER.fullmatch((cell or "").strip(" ")):
                            value = Decimal(cell.strip(" ")).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                            values[line[1], line[3], int(year)] = (value, line[0], *at)
            elif name.startswith("Metadata_Country_"):
                notes |= {line[0]: (*line[1:5], *at) for line in lines[1:]}
            elif name.startswith("Metadata_Indicator_"):
                indicators |= {line[lines[0].index("INDICATOR_CODE")]: (*map(line.__getitem__, map(lines[0].index, INDICATOR_FIELDS[1:])), row.download_id)
                               for line in lines[1:]}
    return values, notes, indicators


def test_backlog_merged_in_parts_equals_reading_it_in_order(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    values, notes, _ = latest(source)
    whole = spark.read.parquet(os.path.join(source, "archive_backlog.parquet"))
    part = os.path.join(scratch_dir, "part")
    whole.where(F.col("download_id") % 3 == 1).write.parquet(os.path.join(part, "archive_backlog.parquet"))
    for job, width, want in ((backlog.archive_backlog_load, 3, values), (backlog.archive_notes_merge, 1, notes)):
        for folder in (part, source, source):
            got = job(spark, folder, os.path.join(scratch_dir, "store")).collect()
        assert {(tuple(r)[:width] if width > 1 else r[0]): tuple(r)[width:] for r in got} == want and len(got) == len(want)


def test_catalog_takes_the_latest_description_of_each_indicator(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "odd")
    *_, described = latest(source)
    catalog = {r.INDICATOR_CODE: (r.INDICATOR_NAME, r.SOURCE_NOTE, r.SOURCE_ORGANIZATION, None)
               for r in spark.read.parquet(os.path.join(source, "indicator_catalog.parquet")).collect()}
    for _ in range(2):
        got = backlog.indicator_catalog_merge(spark, source, os.path.join(scratch_dir, "store")).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == catalog | described and len(got) == len(catalog | described)
    assert described and catalog.keys() - described.keys()
