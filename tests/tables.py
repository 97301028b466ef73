"""Builders of small source tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

PAGES_SCHEMA = "page_id bigint, run_id bigint, page int, fetched_at timestamp_ntz, body string"


def record(rid, name, region="North", tier="High income", lon="1.5", lat="2.5", admin=True):
    rec = {"id": rid, "iso2Code": rid[:2] if rid else None, "name": name,
           "region": {"id": "R", "iso2code": "R1", "value": region},
           "incomeLevel": {"id": "T", "iso2code": "T1", "value": tier},
           "lendingType": {"id": "L", "iso2code": "L1", "value": "Lend"},
           "capitalCity": "Cap", "longitude": lon, "latitude": lat}
    if admin:
        rec["adminregion"] = {"id": "A", "iso2code": "A1", "value": "Admin"}
    return rec


def page_body(page, records, pages=1):
    return json.dumps([{"page": page, "pages": pages, "per_page": "50", "total": 0}, records])


def ts(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute, 0)


def write_pages(spark: SparkSession, folder: str, rows) -> None:
    spark.createDataFrame(rows, PAGES_SCHEMA).write.mode("errorifexists").parquet(
        os.path.join(folder, "entity_pages.parquet"))


def sheet_schema(years) -> str:
    cols = ["source_file string", "load_date date", "line_no int", "country_name string",
            "country_code string", "indicator_name string", "indicator_code string"]
    return ", ".join(cols + [f"y{y} string" for y in years])


def header_row(source_file, load_date, line_no, years):
    return (source_file, load_date, line_no, "Country Name", "Country Code", "Indicator Name",
            "Indicator Code", *[str(y) for y in years])


def write_sheets(spark: SparkSession, folder: str, rows, years) -> None:
    spark.createDataFrame(rows, sheet_schema(years)).write.mode("errorifexists").parquet(
        os.path.join(folder, "indicator_sheets.parquet"))

