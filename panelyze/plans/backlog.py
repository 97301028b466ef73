"""Jobs over a backlog of zipped downloads that repeat and revise each other.

New downloads are expanded once, their members kept and their rows merged into stored
tables by key, where a later download replaces what it repeats and deletes nothing. Every
table notes the downloads that it holds. After a stop, the same rows are merged again,
which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze import sinks
from panelyze.operators.current import OBSERVATION_KEY, SERIES_KEY
from panelyze.operators.latest import latest_per_key, merge_latest
from panelyze.plans.archives import LANDED, archive_table
from panelyze.plans.loads import _store, merge_new_sheets
from panelyze.schemas import VALUE_TYPE, schema_of
from panelyze.sources import archives
from panelyze.sources.feed import classify_pages
from panelyze.sources.tables import read_table

SOURCE = [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("download_id", T.LongType())]
VALUES = T.StructType([T.StructField("CountryCode", T.StringType()), T.StructField("IndicatorCode", T.StringType()),
                       T.StructField("Year", T.IntegerType()), T.StructField("Value", VALUE_TYPE),
                       T.StructField("CountryName", T.StringType()), *SOURCE])
INDICATORS = T.StructType([*(T.StructField(name, T.StringType()) for name in archives.INDICATOR_FIELDS), *SOURCE])
MEMBERS = T.StructType([*LANDED.fields, SOURCE[0]])
NOTES = T.StructType([*(T.StructField(name, T.StringType()) for name in archives.NOTE_FIELDS), *SOURCE])


def _members(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Members of all downloads, each download opened once for all tables. Downloads that
    can't be read are rows with ``error`` and go to a quarantine table."""
    backlog = read_table(spark, source_dir, "archive_backlog").withColumnRenamed("download_id", "archive_id")
    landing = archive_table(spark, store, "backlog_landing")
    landing.add(backlog, lambda new: archives.expand_archives(new).join(new.select("archive_id", "fetched_at"), "archive_id"), ["load_date"])
    members = landing.rows(MEMBERS)
    archive_table(spark, store, "backlog_quarantine").add(
        members.where(F.col("error").isNotNull()), lambda broken: broken.select(F.col("archive_id").alias("download_id"), "error"))
    return members


def _merge_new(spark: SparkSession, source_dir: str, store: str, name: str, key: list[str], schema: T.StructType,
               records_of: Callable[[DataFrame], DataFrame], rows_of: Callable[[DataFrame], DataFrame],
               bucket_key: list[str] | None = None) -> DataFrame:
    """Merge the downloads that the table ``name`` does not hold yet and return it."""
    members = _members(spark, source_dir, store)
    rows = archive_table(spark, store, f"{name}_rows")
    refused = archive_table(spark, store, f"{name}_quarantine")
    refused.add(members, lambda new: records_of(new).where(F.col("error").isNotNull()).select(F.col("archive_id").alias("download_id"), "error"))
    row_schema = T.StructType([*schema.fields, T.StructField("record_no", T.IntegerType())])
    rows.add(members, lambda new: rows_of(records_of(new)).join(new.select("archive_id", "fetched_at").distinct(), "archive_id")
             .withColumnRenamed("archive_id", "download_id").select(*row_schema.names))
    table = sinks.BucketedTable(spark, f"{store}/{name}", bucket_key or key)
    order = [F.col("fetched_at"), F.col("download_id")]
    for version in rows.versions():  # batches and versions have the same numbers
        if version > (table.latest_version() or 0):
            latest = latest_per_key(rows.rows(row_schema, [version]), key, [*order, F.col("record_no")],
                                    [column for column in schema.names if column not in key])
            table.merge(latest.select(*schema.names), lambda stored, new: merge_latest(stored, new, key, order).select(*schema.names),
                        version, schema)
    result = table.read(schema=schema)
    return (spark.createDataFrame([], schema) if result is None else result).select(*schema.names)


def archive_backlog_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Latest value of every area, indicator and year over all downloads of the backlog."""
    return _merge_new(spark, source_dir, _store(spark, source_dir, store_dir), "backlog_values", OBSERVATION_KEY, VALUES,
                      archives.data_records, lambda records: archives.archive_observations(records, ["record_no"]), SERIES_KEY)


def archive_notes_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Latest note row of every area over all downloads of the backlog, replaced whole."""
    return _merge_new(spark, source_dir, _store(spark, source_dir, store_dir), "backlog_notes", ["CountryCode"], NOTES,
                      archives.notes_records, lambda records: archives.archive_area_notes(records, ["record_no"]))


def indicator_catalog_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """The indicator catalog, brought up to date with the indicator metadata inside the
    downloads: a code that downloads describe has its row whole from the latest of them,
    any other its row of the catalog. Each run stores the result as a version of its own."""
    store = _store(spark, source_dir, store_dir)
    described = _merge_new(spark, source_dir, store, "backlog_indicators", ["INDICATOR_CODE"], INDICATORS,
                           archives.indicator_records, lambda records: archives.archive_indicators(records, ["record_no"]))
    columns = [*archives.INDICATOR_FIELDS, "download_id"]
    described = described.select(*columns)
    others = read_table(spark, source_dir, "indicator_catalog").join(described.select("INDICATOR_CODE"), "INDICATOR_CODE", "left_anti")
    merged = described.unionByName(others.withColumn("download_id", F.lit(None).cast("long")).select(*columns))
    table = sinks.VersionedTable(spark, f"{store}/indicator_catalog")
    table.write(merged, (table.latest_version() or 0) + 1)
    return table.read(schema=merged.schema)


UNIFIED = ["CountryCode", "IndicatorCode", "Year", "Value", "CountryName", "load_date", "download_id"]


def unified_observation_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """One table with the latest value of every area, indicator and year, whether a sheet
    file or a download delivered it; on the same date the download wins.

    New deliveries of both kinds are merged into a stored table each, and the two meet
    here, as the next version of the common table.
    """
    store = _store(spark, source_dir, store_dir)
    sheets = merge_new_sheets(spark, source_dir, store).withColumn("download_id", F.lit(None).cast("long"))
    downloads = archive_backlog_load(spark, source_dir, store_dir).withColumn("load_date", F.to_date("fetched_at"))
    both = sheets.select(*UNIFIED).unionByName(downloads.select(*UNIFIED))
    latest = latest_per_key(both.repartition(*SERIES_KEY), OBSERVATION_KEY, [F.col("load_date"), F.col("download_id").isNotNull()], UNIFIED[3:])
    table = sinks.VersionedTable(spark, f"{store}/unified_values")
    table.write(latest.select(*UNIFIED), (table.latest_version() or 0) + 1)
    return table.read(schema=latest.schema)


def missed_fetches(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """What has to be fetched again: pages that a crawl never received intact, up to the
    count that its valid pages announce, and URLs whose newest download is broken."""
    pages = classify_pages(read_table(spark, source_dir, "entity_pages"))
    valid = F.col("status") == "valid"
    announced = F.from_json(F.get_json_object("body", "$[0]"), "pages bigint")["pages"]
    counts = pages.where(valid).groupBy("run_id").agg(F.max(announced).alias("last")).where("last >= 1")
    expected = counts.select("run_id", F.explode(F.sequence(F.lit(1), F.col("last").cast("int"))).alias("page"))
    tried = pages.groupBy("run_id", "page").agg(F.max("fetched_at").alias("last_tried"), F.bool_or(valid).alias("received"))
    missed = tried.join(expected, ["run_id", "page"], "full").where(~F.coalesce("received", F.lit(False)))
    _members(spark, source_dir, store := _store(spark, source_dir, store_dir))
    broken = archive_table(spark, store, "backlog_quarantine").rows(schema_of(download_id=T.LongType()))
    downloads = read_table(spark, source_dir, "archive_backlog").select("url", "fetched_at", "download_id")
    newest = latest_per_key(downloads, ["url"], [F.col("fetched_at"), F.col("download_id")], ["download_id", "fetched_at"])
    again = newest.join(broken, "download_id", "left_semi")
    none = lambda kind: F.lit(None).cast(kind)
    return missed.select(F.lit("page").alias("kind"), "run_id", "page", none("string").alias("url"), "last_tried").unionByName(
        again.select(F.lit("archive").alias("kind"), none("long").alias("run_id"), none("int").alias("page"), "url", F.col("fetched_at").alias("last_tried")))
