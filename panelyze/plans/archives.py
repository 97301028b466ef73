"""Jobs over the zipped downloads: member landing, observations and area notes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze import sinks
from panelyze.plans.loads import _store, sheet_observation_load
from panelyze.schemas import VALUE_TYPE, schema_of
from panelyze.sources import archives
from panelyze.sources.tables import read_table

MEMBER_COLUMNS = ["archive_id", "member_name", "load_date", "landing_name", "bytes", "content"]


LONG, INT, TEXT, DATE = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
LANDED = schema_of(archive_id=LONG, member_name=TEXT, landing_name=TEXT, bytes=LONG, content=T.BinaryType(), error=TEXT, load_date=DATE)
BROKEN = schema_of(archive_id=LONG, load_date=DATE, error=TEXT)
REFUSED = schema_of(archive_id=LONG, load_date=DATE, record_no=INT, fields=T.ArrayType(TEXT), error=TEXT)
OBSERVATIONS = schema_of(archive_id=LONG, CountryName=TEXT, CountryCode=TEXT, IndicatorName=TEXT, IndicatorCode=TEXT, Year=INT,
                         Value=VALUE_TYPE, load_date=DATE)
NOTES = schema_of(archive_id=LONG, **dict.fromkeys(archives.NOTE_FIELDS, TEXT), load_date=DATE)


def archive_table(spark: SparkSession, store: str, name: str) -> sinks.GrowingTable:
    """A stored table that takes each archive once."""
    return sinks.GrowingTable(spark, f"{store}/{name}", ["archive_id"])


def _landed_members(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Members of all archives, one folder per load date; unreadable archives are rows
    with ``error`` and also go to a quarantine table. Archives that the landing table
    holds already are not opened again."""
    landing = archive_table(spark, store, "archive_landing")
    landing.add(read_table(spark, source_dir, "indicator_archives"), archives.expand_archives, ["load_date"])
    landed = landing.rows(LANDED)
    archive_table(spark, store, "archive_quarantine").add(
        landed.where(F.col("error").isNotNull()), lambda broken: broken.select(*BROKEN.names))
    return landed


def _read_members(spark: SparkSession, source_dir: str, store: str, name: str, schema: T.StructType,
                  records_of: Callable[[DataFrame], DataFrame], rows_of: Callable[[DataFrame], DataFrame],
                  partition_by: list[str] | None = None) -> DataFrame:
    """Bring the table ``name`` up to date with one kind of member of all archives. Records
    that don't fit their header, and members that are no CSV text, are quarantined."""
    landed = _landed_members(spark, source_dir, store)
    archive_table(spark, store, f"{name}_quarantine").add(
        landed, lambda members: records_of(members).where(F.col("error").isNotNull()).select(*REFUSED.names))
    table = archive_table(spark, store, name)
    table.add(landed, lambda members: rows_of(records_of(members)), partition_by)
    return table.rows(schema)


def archive_member_landing(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Expand each download into its members with dated landing names.

    Members are written once into a landing table with one folder per load
    date; unreadable downloads go to a quarantine table by archive id. Downloads
    that arrive later are added by the next run.
    """
    landed = _landed_members(spark, source_dir, _store(spark, source_dir, store_dir))
    return landed.where(F.col("error").isNull()).select(*MEMBER_COLUMNS)


def archive_observation_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse the data CSV of each download into long observations, each download once,
    partitioned by load date; unreadable downloads and records are quarantined."""
    return _read_members(spark, source_dir, _store(spark, source_dir, store_dir), "archive_observations", OBSERVATIONS,
                         archives.data_records, archives.archive_observations, ["load_date"])


def archive_area_notes_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rows of the country metadata member of every readable download, each download
    once; unreadable downloads and records are quarantined."""
    return _read_members(spark, source_dir, _store(spark, source_dir, store_dir), "archive_area_notes", NOTES,
                         archives.notes_records, archives.archive_area_notes)


def all_observations_union(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sheet and archive observations in one long table, matched by column name;
    columns one side lacks are null. Nothing is deduplicated."""
    sheet_obs = sheet_observation_load(spark, source_dir, store_dir, add_new=True)
    archive_obs = archive_observation_load(spark, source_dir, store_dir)
    union = sheet_obs.unionByName(archive_obs, allowMissingColumns=True)
    return union.select("CountryName", "CountryCode", "IndicatorName", "IndicatorCode", "Year", "Value",
                        "load_date", "source_file", "line_no", "archive_id")

