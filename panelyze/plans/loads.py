"""Loading, merging and exporting the panel's stored tables.

Stored tables live in a store folder. Jobs take it as an argument; when it is
omitted they use a folder below the cluster's shared ``spark.checkpoint.dir``
named after the source folder, so repeated runs over the same sources find the
tables they wrote before.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze import sinks
from panelyze.functions.cells import compat_measure
from panelyze.operators.current import (OBSERVATION_KEY, SERIES_KEY, StoredTables, current_entities, current_entities_from_records,
                                        current_observations, current_observations_from, gather_series, merge_entity_rows)
from panelyze.operators.latest import latest_per_key
from panelyze.operators.layout import kept
from panelyze.plans import entities, panel
from panelyze.plans.common_sql import FEED_CTES_SQL, RECORD_COLUMN_LIST_SQL, SHEET_CTES_SQL, with_ctes
from panelyze.plans.panel import bottom_k_by_region_df
from panelyze.schemas import OBSERVATION_COLUMNS, OUTPUT_INDICATOR, RECORD_COLUMNS, SHEET_KEYS, VALUE_TYPE
from panelyze.session import shared_root
from panelyze.sources import feed
from panelyze.sources import sheets as sheet_source
from panelyze.sources import snapshots
from panelyze.sources.tables import read_table

log = logging.getLogger(__name__)

FILE_KEY = ["source_file", "load_date"]
STAGING_COLUMNS = ["page_id", "run_id", "fetched_at", "position"] + RECORD_COLUMNS
DIMENSION_COLUMNS = RECORD_COLUMNS + ["fetched_at", "page_id"]
CURRENT_VALUE_COLUMNS = ["CountryCode", "IndicatorCode", "Year", "Value", "load_date", "CountryName"]


def default_store(spark: SparkSession, source_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/panelyze-store/{digest}"


def _store(spark: SparkSession, source_dir: str, store_dir: str | None) -> str:
    return (store_dir or default_store(spark, source_dir)).rstrip("/")


# ---------------------------------------------------------------- entity feed

STAGING_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("position", T.IntegerType()), *(T.StructField(c, T.StringType()) for c in RECORD_COLUMNS)])


def page_table(spark: SparkSession, store: str, name: str) -> sinks.GrowingTable:
    """A stored table that takes each feed page once."""
    return sinks.GrowingTable(spark, f"{store}/{name}", ["page_id"])


def entity_feed_load(spark: SparkSession, source_dir: str, store_dir: str | None = None, add_new: bool = False) -> DataFrame:
    """Load every record of every valid feed page into the flat staging table,
    once; bad pages go to a quarantine table. A run that finds the staging table
    present writes nothing and logs the skip, unless ``add_new`` asks for the pages
    that came since."""
    store = _store(spark, source_dir, store_dir)
    staging = page_table(spark, store, "entity_staging")
    if staging.versions() and not add_new:
        log.warning("table %s already present; load skipped", staging.path)
    else:
        pages = read_table(spark, source_dir, "entity_pages")
        page_table(spark, store, "entity_page_quarantine").add(pages, feed.bad_pages)
        staging.add(pages, lambda new: feed.feed_records(new).select(*STAGING_COLUMNS))
    return staging.rows(STAGING_SCHEMA)


ENTITY_FEED_LOAD_SQL = with_ctes(FEED_CTES_SQL, query=f"""
SELECT page_id, run_id, fetched_at, position, {RECORD_COLUMN_LIST_SQL} FROM records""")


def _dimension_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLUMNS]
                        + [T.StructField("fetched_at", T.TimestampNTZType()),
                           T.StructField("page_id", T.LongType())])


DIMENSION_BUCKETS = 256


def dimension_table(spark: SparkSession, dim_path: str) -> sinks.BucketedTable:
    """The entity dimension, bucketed by a hash of the id."""
    return sinks.BucketedTable(spark, dim_path, ["id"], DIMENSION_BUCKETS)


def read_dimension(spark: SparkSession, dim_path: str, version: int | None = None) -> DataFrame | None:
    result = dimension_table(spark, dim_path).read(version, _dimension_schema())
    return result.select(*DIMENSION_COLUMNS) if result is not None else None


def merge_pages_into_dimension(spark: SparkSession, pages: DataFrame, dim_path: str,
                               version: int | None = None) -> DataFrame:
    """Merge one batch of feed pages into the entity dimension kept at ``dim_path``
    and commit the result as ``version`` (default: the next one).

    Only the id buckets the batch's entities fall into are rewritten; a version
    already committed is left as it is.
    """
    return merge_records_into_dimension(spark, feed.feed_records(pages, keep=("page_id", "fetched_at")),
                                        dim_path, version)


def merge_records_into_dimension(spark: SparkSession, records: DataFrame, dim_path: str,
                                 version: int | None = None) -> DataFrame:
    """Merge flattened feed records (with ``page_id``, ``fetched_at`` and
    ``position``) into the entity dimension, as ``merge_pages_into_dimension``
    does for pages; used where the records are already staged."""
    table = dimension_table(spark, dim_path)
    version = version or (table.latest_version() or 0) + 1
    incoming = current_entities_from_records(records, with_source=True)
    table.merge(incoming, merge_entity_rows, version, _dimension_schema())
    return read_dimension(spark, dim_path, version)


ENTITY_DIMENSION_MERGE_SQL = with_ctes(FEED_CTES_SQL, query=f"""
SELECT {RECORD_COLUMN_LIST_SQL}, fetched_at, page_id FROM current_entities""")


def entity_dimension_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the feed into the entity dimension so each id holds its latest record."""
    store = _store(spark, source_dir, store_dir)
    return merge_pages_into_dimension(spark, read_table(spark, source_dir, "entity_pages"),
                                      f"{store}/entity_dimension")


# ---------------------------------------------------------------- observations

def _observation_schema() -> T.StructType:
    return T.StructType([
        T.StructField("CountryName", T.StringType()), T.StructField("CountryCode", T.StringType()),
        T.StructField("IndicatorName", T.StringType()), T.StructField("IndicatorCode", T.StringType()),
        T.StructField("Year", T.IntegerType()), T.StructField("Value", VALUE_TYPE),
        T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("load_date", T.DateType())])


def observation_table(spark: SparkSession, store: str) -> sinks.GrowingTable:
    """The stored observations, which take each sheet file of a release once."""
    return sinks.GrowingTable(spark, f"{store}/observations", FILE_KEY)


def sheet_observation_load(spark: SparkSession, source_dir: str, store_dir: str | None = None, add_new: bool = False) -> DataFrame:
    """Unpivot sheet data lines into the observation table, partitioned by release
    date, once; an existing table is left as it is, unless ``add_new`` asks for the
    files that came since. A file is known by its name and release."""
    table = observation_table(spark, _store(spark, source_dir, store_dir))
    if table.versions() and not add_new:
        log.warning("table %s already present; load skipped", table.path)
    else:
        table.add(read_table(spark, source_dir, "indicator_sheets"), sheet_source.observations, ["load_date"], gather=False)
    return table.rows(_observation_schema()).select(*OBSERVATION_COLUMNS)


SHEET_OBSERVATION_LOAD_SQL = with_ctes(SHEET_CTES_SQL, query="""
SELECT CountryName, CountryCode, IndicatorName, IndicatorCode, Year, Value, load_date, source_file, line_no
FROM observations""")


def checked_sheet_load(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load, once, the observations of the sheet files whose preamble and header
    pass the header check; refuse the other files and report them, with their
    check results, in a table of refused files."""
    store = _store(spark, source_dir, store_dir)
    sheets = read_table(spark, source_dir, "indicator_sheets")
    checks = sheet_source.header_check(sheets)
    accepted = checks.where(F.col("header_ok")).select(*FILE_KEY)
    path = f"{store}/checked_observations"
    if sinks.load_once(checks.where(~F.col("header_ok")), f"{store}/refused_sheet_files"):
        count = sinks.VersionedTable(spark, f"{store}/refused_sheet_files").read().count()
        if count:
            log.warning("refused %d sheet files whose header is not ok; see %s/refused_sheet_files", count, store)
    # The names of the files are few beside their lines, which then stay where they are read.
    lines = sheets.join(F.broadcast(accepted), FILE_KEY, "left_semi")
    sinks.load_once(sheet_source.observations(lines), path, partition_by=["load_date"], gather=False)
    return sinks.VersionedTable(spark, path).read(schema=_observation_schema()).select(*OBSERVATION_COLUMNS)


_YEARS_OK_SQL = " AND ".join(f"y{year} = '{year}'" for year in range(1960, 2025))

CHECKED_SHEET_LOAD_SQL = with_ctes(SHEET_CTES_SQL, query=f"""
, marked AS (
    SELECT source_file, load_date, indicator_code = 'Indicator Code' AS is_header,
           coalesce(country_name = 'Country Name' AND country_code = 'Country Code'
                    AND indicator_name = 'Indicator Name' AND {_YEARS_OK_SQL}, false) AS labels_ok
    FROM indicator_sheets),
good AS (
    SELECT source_file, load_date FROM marked GROUP BY ALL
    HAVING count(*) FILTER (WHERE is_header) > 0 AND coalesce(bool_and(labels_ok) FILTER (WHERE is_header), false))
SELECT o.CountryName, o.CountryCode, o.IndicatorName, o.IndicatorCode, o.Year, o.Value, o.load_date,
       o.source_file, o.line_no
FROM observations o JOIN good g ON o.source_file = g.source_file AND o.load_date = g.load_date""")


def _current_value_schema() -> T.StructType:
    return T.StructType([
        T.StructField("CountryCode", T.StringType()), T.StructField("IndicatorCode", T.StringType()),
        T.StructField("Year", T.IntegerType()), T.StructField("Value", VALUE_TYPE),
        T.StructField("load_date", T.DateType()), T.StructField("CountryName", T.StringType())])


def merge_current_values(current: DataFrame, observations: DataFrame, table: sinks.BucketedTable | None = None) -> DataFrame:
    """Upsert observations into current values: per (area, indicator, year) the
    latest release wins (then the largest value, then the smallest name). Order
    and batching of releases do not matter and re-merging changes nothing. Rows that go
    to ``table`` are gathered by its parts."""
    incoming = observations.select(*CURRENT_VALUE_COLUMNS)
    both = current.select(*CURRENT_VALUE_COLUMNS).unionByName(incoming)
    return current_observations_from(both, table=table)


def current_value_table(spark: SparkSession, path: str, buckets: int = 64) -> sinks.BucketedTable:
    """The current-value table, bucketed by a hash of area and indicator."""
    return sinks.BucketedTable(spark, path, SERIES_KEY, buckets)


def merge_observations_into(spark: SparkSession, observations: DataFrame, path: str,
                            version: int | None = None, buckets: int = 64) -> DataFrame | None:
    """Merge observations into the current-value table at ``path``.

    The table is bucketed by series, so a sheet line touches one bucket, and a much
    reported indicator still spreads over all of them. ``version`` defaults to the next one; a
    version already committed is left as it is.
    """
    values = current_observations_from(observations, table=current_value_table(spark, path, buckets))
    return merge_values_into(spark, values, path, version, buckets)


def merge_values_into(spark: SparkSession, values: DataFrame, path: str, version: int | None = None, buckets: int = 64) -> DataFrame | None:
    """Merge observations, of which there is one per area, indicator and year already, as
    ``merge_observations_into`` does. Values that name their part of the table are not sent again."""
    table = current_value_table(spark, path, buckets)
    version = version or (table.latest_version() or 0) + 1
    part = [table.PART] if table.PART in values.columns else []
    table.merge(values.select(*part, *CURRENT_VALUE_COLUMNS), lambda stored, new: merge_current_values(stored, new, table), version,
                _current_value_schema())
    result = table.read(version, _current_value_schema())
    return result.select(*CURRENT_VALUE_COLUMNS) if result is not None else None


def observation_release_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert all releases into the current-value table keyed by area, indicator and year."""
    path = f"{_store(spark, source_dir, store_dir)}/current_values"
    values = current_observations(read_table(spark, source_dir, "indicator_sheets"), table=current_value_table(spark, path))
    return merge_values_into(spark, values, path)


OBSERVATION_RELEASE_MERGE_SQL = with_ctes(SHEET_CTES_SQL, query="""
SELECT CountryCode, IndicatorCode, Year, Value, load_date, CountryName FROM current_observations""")


def release_withdrawal(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                       release_date: dt.date | str | None = None) -> DataFrame:
    """Take one release, by default the latest, back out of the stored current values.

    Every value that the release supplied falls back to the newest other release that has
    one, or disappears. Only the buckets of such values are written again; withdrawing
    the release twice changes nothing more, and merging it again brings its values back.
    """
    sheets = read_table(spark, source_dir, "indicator_sheets")
    date = sheets.agg(F.max("load_date")).first()[0] if release_date is None else _run_date(release_date)
    table = current_value_table(spark, f"{_store(spark, source_dir, store_dir)}/withdrawal_values")
    rest = sheets.where(~F.col("load_date").eqNullSafe(F.lit(date)))
    merge_values_into(spark, current_observations(rest if table.versions() else sheets, table=table), table.path)
    stored = table.read(schema=_current_value_schema())
    gone = stored.where(F.col("load_date") == F.lit(date)).select(*OBSERVATION_KEY)
    series = gone.select(*SERIES_KEY).distinct()
    of_series = rest["country_code"].eqNullSafe(series["CountryCode"]) & rest["indicator_code"].eqNullSafe(series["IndicatorCode"])
    before = current_observations(rest.join(series, of_series, "left_semi"))
    fallback = gone.join(before, [gone[name].eqNullSafe(before[name]) for name in OBSERVATION_KEY], "left").select(
        *[gone[name] for name in OBSERVATION_KEY], "Value", "load_date", "CountryName").select(*CURRENT_VALUE_COLUMNS)

    def replace(held: DataFrame, changed: DataFrame) -> DataFrame:
        both = held.select(*CURRENT_VALUE_COLUMNS, F.lit(0).alias("_changed")).unionByName(changed.withColumn("_changed", F.lit(1)))
        rows, keys = gather_series(both, table)
        return latest_per_key(rows, keys, [F.col("_changed")], ["Value", "load_date", "CountryName"]).where("Value is not null")

    if not gone.isEmpty():
        table.merge(fallback, replace, table.latest_version() + 1, _current_value_schema())
    return table.read(schema=_current_value_schema()).select(*CURRENT_VALUE_COLUMNS)


RELEASE_WITHDRAWAL_SQL = with_ctes(SHEET_CTES_SQL, query="""
SELECT CountryCode, IndicatorCode, Year, Value, load_date, CountryName FROM observations
WHERE load_date <> (SELECT max(load_date) FROM indicator_sheets)
QUALIFY row_number() OVER (PARTITION BY CountryCode, IndicatorCode, Year
                           ORDER BY load_date DESC, Value DESC, CountryName ASC NULLS LAST) = 1""")


# ---------------------------------------------------------------- incremental file loads


def incremental_sheet_load(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                           files_per_batch: int = 10000) -> DataFrame:
    """Load sheet files not loaded before, each landed file exactly once.

    Files are (source_file, load_date). Each batch writes its observations to
    its own folder and then records its files in the ledger; the ledger entry is
    the commit. A stop before the ledger write leaves an uncommitted folder that
    the next run ignores and writes again under a new attempt, so no file is
    lost or loaded twice.
    """
    store = _store(spark, source_dir, store_dir)
    ledger = sinks.VersionedTable(spark, f"{store}/sheet_ledger")
    data_root = f"{store}/sheet_batches"
    sheets = read_table(spark, source_dir, "indicator_sheets")
    while True:
        loaded = _committed_files(spark, ledger)
        pending = sheets.select(*FILE_KEY).distinct()
        if loaded is not None:
            pending = pending.join(loaded.select(*FILE_KEY), FILE_KEY, "left_anti")
        # Only file names travel to the driver, never rows of data.
        chosen = [(r["source_file"], r["load_date"]) for r in
                  pending.orderBy(*FILE_KEY).limit(files_per_batch).collect()]
        if not chosen:
            break
        batch = (ledger.latest_version() or 0) + 1
        files = spark.createDataFrame(chosen, "source_file string, load_date date")
        # The names reach the scan, which skips the row groups of other files.
        named = sheets.where(F.col("source_file").isin(sorted({name for name, _ in chosen})))
        lines = named.join(files, FILE_KEY, "left_semi")
        once = _observations_once(lines)
        attempt = f"{data_root}/attempt=b{batch:08d}-{uuid.uuid4().hex[:12]}"
        sinks.write_folders(once, attempt, ["load_date"])
        entries = files.withColumn("batch_folder", F.lit(attempt))
        if loaded is not None:
            entries = loaded.unionByName(entries)
        ledger.write(entries, batch)
        if len(chosen) < files_per_batch:
            # Fewer files than a full batch means none were left over.
            break
    return read_incremental_table(spark, ledger)


def _observations_once(lines: DataFrame) -> DataFrame:
    """Observations with one row per file, line and year, however often the file landed."""
    named = sheet_source.data_lines(lines).select(
        *[F.col(old).alias(new) for old, new in zip(SHEET_KEYS, OBSERVATION_COLUMNS)], *FILE_KEY, "line_no", *sheet_source.year_columns(lines))
    last = lambda value: F.max(F.when(value.isNotNull(), F.struct(*OBSERVATION_COLUMNS[:4], value.alias("Value"))))
    return sheet_source.best_cells(named, [*FILE_KEY, "line_no"], last).select(*OBSERVATION_COLUMNS)


INCREMENTAL_SHEET_LOAD_SQL = with_ctes(SHEET_CTES_SQL, query="""
SELECT DISTINCT ON (source_file, load_date, line_no, Year)
       CountryName, CountryCode, IndicatorName, IndicatorCode, Year, Value, load_date, source_file, line_no
FROM observations
ORDER BY source_file, load_date, line_no, Year, CountryName DESC, CountryCode DESC, IndicatorName DESC,
         IndicatorCode DESC, Value DESC""")


def _committed_files(spark: SparkSession, ledger: sinks.VersionedTable) -> DataFrame | None:
    return ledger.read()


def read_incremental_table(spark: SparkSession, ledger: sinks.VersionedTable) -> DataFrame:
    """The committed batches of an incremental load, read as one table."""
    entries = ledger.read()
    if entries is None:
        return spark.createDataFrame([], _observation_schema()).select(*OBSERVATION_COLUMNS)
    folders = sorted(r["batch_folder"] for r in entries.select("batch_folder").distinct().collect())
    root = folders[0].rsplit("/attempt=", 1)[0]
    schema = _observation_schema().add("attempt", T.StringType())
    return (spark.read.schema(schema).option("basePath", root).parquet(*folders)
            .select(*OBSERVATION_COLUMNS))


# ---------------------------------------------------------------- snapshots

def _export_root(spark: SparkSession, source_dir: str, root: str | None) -> str:
    return (root or f"{default_store(spark, source_dir)}/export").rstrip("/")


def _run_date(load_date: dt.date | str | None) -> dt.date:
    if load_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(load_date, str):
        return dt.date.fromisoformat(load_date)
    return load_date


def export_snapshot(spark: SparkSession, entities: DataFrame, observations: DataFrame, root: str,
                    load_date: dt.date) -> DataFrame:
    """Write ``country`` and ``countryGDP`` as headed CSV under root/YYYY/MM/DD.

    An earlier export of the same date is moved aside (not deleted) so the date
    folder holds only this one; other dates are untouched. Row counts come from
    the write itself through an observation, without a second pass.
    """
    folder = snapshots.dated_folder(root, load_date)
    sinks.move_aside(spark, folder, f"{root}/_replaced/{load_date:%Y%m%d}-{uuid.uuid4().hex[:12]}")
    counts = []
    for name, df in (("country", entities.select(*RECORD_COLUMNS)),
                     ("countryGDP", observations.select(*OBSERVATION_COLUMNS))):
        observed = Observation(name)
        snapshots.write_csv(df.observe(observed, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}")
        counts.append((name, load_date, int(observed.get["rows"])))
    sinks.write_file(spark, f"{folder}/{sinks.SUCCESS}", "")
    return spark.createDataFrame(counts, "table_name string, load_date date, rows bigint")


def snapshot_export(spark: SparkSession, source_dir: str, root: str | None = None,
                    load_date: dt.date | str | None = None) -> DataFrame:
    """Export the current entities and the sheet observations for one run date."""
    run_date = _run_date(load_date)
    pages = read_table(spark, source_dir, "entity_pages")
    entities = current_entities_from_records(feed.feed_records(pages, keep=("page_id", "fetched_at")))
    obs = sheet_source.observations(read_table(spark, source_dir, "indicator_sheets"))
    return export_snapshot(spark, entities, obs, _export_root(spark, source_dir, root), run_date)


def read_country_snapshot(spark: SparkSession, root: str, load_date: dt.date,
                          view: str | None = "country") -> DataFrame:
    """The exported entity snapshot as all-string columns, optionally as a view."""
    df = snapshots.read_csv(spark, f"{snapshots.dated_folder(root, load_date)}/country")
    if view:
        df.createOrReplaceTempView(view)
    return df


def snapshot_reread(spark: SparkSession, source_dir: str, root: str | None = None,
                    load_date: dt.date | str | None = None) -> DataFrame:
    """Export the entity snapshot for the run date if needed, then read it back
    as the all-string view ``country``."""
    run_date = _run_date(load_date)
    export = _export_root(spark, source_dir, root)
    path = f"{snapshots.dated_folder(export, run_date)}/country"
    if not sinks.is_complete(spark, path):
        snapshots.write_csv(current_entities(read_table(spark, source_dir, "entity_pages")), path)
    return read_country_snapshot(spark, export, run_date)


_EXPECTED_INFERRED = {"Year": "int", "line_no": "int", "Value": "double", "load_date": "date"}


def read_observation_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported observation snapshot with types inferred from its text.

    The types were noted when the export was written, so its files are read once. An
    export without such a note is looked through first. Columns that should stay text do,
    so that a code that happens to look numeric keeps its exact text.
    """
    types = snapshots.read_types(spark, path)
    if types is None:
        types = dict(snapshots.read_csv(spark, path, infer=True).dtypes)
    schema = ", ".join(f"{name} {types.get(name, 'string') if name in _EXPECTED_INFERRED else 'string'}" for name in OBSERVATION_COLUMNS)
    df = snapshots.read_csv(spark, path, schema=schema)
    return df.select(*[F.col(name).cast(_EXPECTED_INFERRED.get(name, "string")).alias(name) for name in OBSERVATION_COLUMNS])


def inferred_snapshot_scan(spark: SparkSession, source_dir: str, root: str | None = None,
                           load_date: dt.date | str | None = None) -> DataFrame:
    """Export the run date's snapshot if needed, then read ``countryGDP`` back with
    inferred column types."""
    run_date = _run_date(load_date)
    export = _export_root(spark, source_dir, root)
    path = f"{snapshots.dated_folder(export, run_date)}/countryGDP"
    if not sinks.is_complete(spark, path):
        snapshots.write_csv(sheet_source.observations(read_table(spark, source_dir, "indicator_sheets")), path)
    return read_observation_snapshot(spark, path)


# ---------------------------------------------------------------- the daily flow

def _catch_up(staged: sinks.GrowingTable, schema: T.StructType, merged: sinks.VersionedTable,
              merge: Callable[[DataFrame, int], object]) -> None:
    """Merge each batch of ``staged`` as the version of the same number, if that is missing."""
    done = merged.latest_version() or 0
    for version in staged.versions():
        if version > done:
            merge(staged.rows(schema, [version]), version)


def merge_new_sheets(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Load the sheet files that are new and return the current value of every area,
    indicator and year, kept in a stored table of its own."""
    sheet_observation_load(spark, source_dir, store, add_new=True)
    path = f"{store}/daily_values"
    _catch_up(observation_table(spark, store), _observation_schema(), current_value_table(spark, path),
              lambda rows, version: merge_observations_into(spark, rows, path, version))
    values = current_value_table(spark, path).read(schema=_current_value_schema())
    return spark.createDataFrame([], _current_value_schema()) if values is None else values


def _snapshot_of_day(spark: SparkSession, source_dir: str, store: str, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Load the pages and files that are new, merge them, export the day's snapshot and read
    it back: the entities, and the observations of economic output.

    Every step notes what it has seen, so a rerun on unchanged sources writes nothing. A
    snapshot is exported again if the day's first one lacks something that came since.
    """
    entity_feed_load(spark, source_dir, store, add_new=True)
    merge_new_sheets(spark, source_dir, store)
    pages, files, dimension = page_table(spark, store, "entity_staging"), observation_table(spark, store), f"{store}/daily_entities"
    _catch_up(pages, STAGING_SCHEMA, dimension_table(spark, dimension),
              lambda rows, version: merge_records_into_dimension(spark, rows, dimension, version))
    export = f"{store}/export"
    folder = snapshots.dated_folder(export, run_date)
    holds = f"pages {pages.latest_version()}, files {files.latest_version()}"
    if not sinks.exists(spark, f"{folder}/_HOLDS") or sinks.read_text(spark, f"{folder}/_HOLDS") != holds:
        entities = read_dimension(spark, dimension)
        if entities is None:
            entities = spark.createDataFrame([], _dimension_schema())
        export_snapshot(spark, entities, files.rows(_observation_schema()), export, run_date)
        sinks.write_file(spark, f"{folder}/_HOLDS", holds)
    gdp = snapshots.read_csv(spark, f"{folder}/countryGDP")
    gdp.createOrReplaceTempView("country_gdp")
    output = gdp.where(F.col("IndicatorCode") == OUTPUT_INDICATOR).select(
        "CountryCode", "IndicatorCode", F.col("Year").cast("int").alias("Year"),
        F.col("Value").cast(VALUE_TYPE).alias("Value"), F.col("load_date").cast("date").alias("load_date"),
        "CountryName")
    return read_country_snapshot(spark, export, run_date), output


def daily_snapshot_run(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                       load_date: dt.date | str | None = None, year: int = 2017, k: int = 3) -> DataFrame:
    """Load what is new in feed and sheets, merge it, export the dated snapshot and answer
    the bottom-k question from the re-read snapshot. A rerun on the same date and
    sources writes no stored table again and gives the same rows."""
    country, output = _snapshot_of_day(spark, source_dir, _store(spark, source_dir, store_dir), _run_date(load_date))
    return bottom_k_by_region_df(current_observations_from(output.where(F.col("Year") == year)), country, year, k)


ANSWER_COLUMNS = {"question": "int", "Region": "string", "CountryName": "string", "CountryCode": "string", "Year": "int",
                  "IncomeValue": "string", "GDPValue": "decimal(38,4)", "PercChange": "double",
                  "cumulative_sum": "decimal(38,4)", "ranking": "int"}


def snapshot_questions_run(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                           load_date: dt.date | str | None = None, numeric: str = "compat") -> DataFrame:
    """Run the daily flow and answer all six standard questions from the day's snapshot.

    Returns the rows of all answers, numbered by ``question``: 1 areas in the upper middle
    tier, 2 areas in the low tier by region, 3 the leading region, 4 regional totals, 5
    growth between observations and 6 the smallest economies of each region. With
    ``numeric`` 'compat', output values first go through the lossy cast of older reports;
    'exact' leaves them as they are.
    """
    if numeric not in ("compat", "exact"):
        raise ValueError(f"numeric is 'compat' or 'exact', not {numeric!r}")
    country, output = _snapshot_of_day(spark, source_dir, _store(spark, source_dir, store_dir), _run_date(load_date))
    rows = kept(current_observations_from(output))  # three answers need them, and the whole export has to be read for them

    def tables(scale: int) -> StoredTables:
        value = compat_measure("Value", scale).cast(VALUE_TYPE) if numeric == "compat" else F.col("Value")
        return StoredTables(country, rows.withColumn("Value", value))

    answers = [entities.entities_in_tier(spark, tables(4)), entities.tier_members_by_region(spark, tables(4)),
               entities.leading_region(spark, tables(4)), panel.regional_totals(spark, tables(4)),
               panel.period_growth(spark, tables(4)), panel.bottom_k_by_region(spark, tables(0))]
    renamed = {"region": "Region", "Country": "CountryName"}
    result = None
    for number, answer in enumerate(answers, start=1):
        names = {renamed.get(name, name): F.col(name) for name in answer.columns} | {"question": F.lit(number)}
        part = answer.select(*[names.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in ANSWER_COLUMNS.items()])
        result = part if result is None else result.unionByName(part)
    return result
