"""The panel as it was known at each past release, and roll-ups against their members.

Values and entities are turned into versions with the interval of releases over which
they were the latest known. Each version is then laid out over the releases of its
interval, so values and entities of all releases meet in one equality join and the
sources are read once, however many releases there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyze import sinks
from panelyze.functions.cells import percent_change
from panelyze.operators.current import entity_order
from panelyze.operators.latest import latest_per_key
from panelyze.plans.common_sql import FEED_CTES_SQL, SHEET_CTES_SQL, with_ctes
from panelyze.plans.entities import load_current_entities
from panelyze.plans.loads import _store
from panelyze.plans.panel import load_panel
from panelyze.schemas import OUTPUT_INDICATOR, VALUE_TYPE, schema_of
from panelyze.sources import feed
from panelyze.sources import sheets as sheet_source
from panelyze.sources.tables import read_table

SNAPSHOT = schema_of(release_date=T.DateType(), CountryCode=T.StringType(), Year=T.IntegerType(), CountryName=T.StringType(),
                     Value=VALUE_TYPE, value_date=T.DateType(), Region=T.StringType(), IncomeLevel=T.StringType())


def release_dates(sheets: DataFrame) -> list[dt.date]:
    """All releases, oldest first; one date per release is all that reaches the driver."""
    return sorted(row[0] for row in sheets.select("load_date").where("load_date is not null").distinct().collect())


def over_releases(versions: DataFrame, key: list[str], since: str, releases: Column) -> DataFrame:
    """Repeat each version for every release from its ``since`` on, up to the next version
    of the same key, as ``release_date``. A key has one version per release at most."""
    until = F.lead(since).over(Window.partitionBy(*key).orderBy(since))
    known = F.filter(releases, lambda r: (r >= F.col(since)) & (F.col("_until").isNull() | (r < F.col("_until"))))
    return versions.withColumn("_until", until).withColumn("release_date", F.explode(known)).drop("_until")


def panel_as_known(sheets: DataFrame, pages: DataFrame, releases: list[dt.date]) -> DataFrame:
    """One row per release and row of its panel, with region and tier as known then."""
    dates = F.array(*map(F.lit, releases)).cast("array<date>")
    observed = sheet_source.observations(sheets, [OUTPUT_INDICATOR])
    best = [-F.col("Value"), F.col("CountryName").isNull(), F.col("CountryName")]
    values = latest_per_key(observed, ["CountryCode", "Year", "load_date"], best, ["Value", "CountryName"], smallest=True)
    values = over_releases(values, ["CountryCode", "Year"], "load_date", dates)
    # A record counts from the first release on or after the day its page was fetched.
    seen = F.array_min(F.filter(dates, lambda r: r >= F.to_date("fetched_at")))
    records = feed.feed_records(pages, keep=("page_id", "fetched_at")).withColumn("_since", seen).where("_since is not null")
    entities = latest_per_key(records, ["id", "_since"], entity_order(), ["regionvalue", "incomeLevelvalue"])
    entities = over_releases(entities, ["id"], "_since", dates).select(
        "release_date", F.col("id").alias("CountryCode"), F.col("regionvalue").alias("Region"), F.col("incomeLevelvalue").alias("IncomeLevel"))
    joined = values.join(entities, ["release_date", "CountryCode"], "left")
    return joined.withColumnRenamed("load_date", "value_date").select(*SNAPSHOT.names)


def release_snapshot_backfill(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                              releases: list[dt.date] | None = None) -> DataFrame:
    """Write the panel of every past release as a dated snapshot and return all of them.

    ``releases`` restricts what is built again; the snapshots of other releases stay as
    they are. All releases are built in one pass over the sources.
    """
    sheets = read_table(spark, source_dir, "indicator_sheets")
    every = release_dates(sheets)
    table = sinks.DatedTable(spark, f"{_store(spark, source_dir, store_dir)}/release_snapshots", "release_date")
    chosen = every if releases is None else [date for date in every if date in releases]
    if chosen:
        known = panel_as_known(sheets, read_table(spark, source_dir, "entity_pages"), every)
        table.replace(known.where(F.col("release_date").isin(chosen)), chosen)
    return table.rows(SNAPSHOT)


RELEASE_SNAPSHOT_BACKFILL_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, releases AS (SELECT DISTINCT load_date AS release_date FROM indicator_sheets),
known AS (
    SELECT r.release_date, o.* FROM releases r JOIN observations o ON o.load_date <= r.release_date
    WHERE o.IndicatorCode = 'EC.OUT.TOTL.CD'
    QUALIFY row_number() OVER (PARTITION BY r.release_date, o.CountryCode, o.Year
                               ORDER BY o.load_date DESC, o.Value DESC, o.CountryName ASC NULLS LAST) = 1),
entities AS (
    SELECT r.release_date, e.* FROM releases r JOIN records e ON CAST(e.fetched_at AS DATE) <= r.release_date
    QUALIFY row_number() OVER (PARTITION BY r.release_date, e.id ORDER BY e.fetched_at DESC, e.page_id DESC, e.position DESC) = 1)
SELECT k.release_date, k.CountryCode, k.Year, k.CountryName, k.Value, k.load_date AS value_date,
       e.regionvalue AS Region, e.incomeLevelvalue AS IncomeLevel
FROM known k LEFT JOIN entities e ON e.release_date = k.release_date AND e.id = k.CountryCode""")


# ---------------------------------------------------------------- roll-ups

ROLL_UP = "Aggregates"
REGION_SUFFIX = " (all income levels)"


def _memberships(region: str, tier: str) -> Column:
    """The roll-ups that an area belongs to, as (kind, name): one by tier, one by region."""
    return F.array(F.struct(F.lit("income").alias("kind"), F.col(tier).alias("name")),
                   F.struct(F.lit("region").alias("kind"), F.concat(F.trim(region), F.lit(REGION_SUFFIX)).alias("name")))


def rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economic output reported for region and income roll-ups against the sum of their
    members, per roll-up, kind of membership and year.

    Areas and roll-ups are both brought under the name of the roll-up they belong to or
    are, so one pass over the panel sums the members and finds the reported values. A
    roll-up without any member is left out; one whose members report nothing in a year
    stays, without a total.
    """
    entities = load_current_entities(spark, source_dir).select("id", "name", "regionvalue", "incomeLevelvalue")
    is_rollup = F.col("regionvalue").eqNullSafe(ROLL_UP)
    itself = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col("name").alias("name")) for kind in ("income", "region")])
    group = F.explode(F.when(is_rollup, itself).otherwise(_memberships("regionvalue", "incomeLevelvalue"))).alias("group")
    grouped = entities.select("id", is_rollup.alias("is_rollup"), group).select("id", "is_rollup", "group.*")
    with_members = grouped.where(~F.col("is_rollup")).select("kind", "name").distinct()
    rows = load_panel(spark, source_dir, named=False).join(grouped, F.col("CountryCode") == F.col("id"))
    summed = rows.groupBy("kind", "name", "Year").agg(
        F.collect_list(F.when(F.col("is_rollup"), F.struct("id", F.col("Value").alias("reported")))).alias("_rollups"),
        F.count_if(~F.col("is_rollup")).alias("areas"),
        F.sum(F.when(~F.col("is_rollup"), F.col("Value"))).cast(VALUE_TYPE).alias("total"))
    each = summed.withColumn("_rollup", F.explode("_rollups")).join(with_members, ["kind", "name"], "left_semi")
    return each.select("_rollup.id", "kind", "Year", "name", "_rollup.reported", "areas", "total",
                       percent_change(F.col("_rollup.reported"), F.col("total")).alias("difference_pct"))


ROLLUP_RECONCILIATION_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, members AS (
    SELECT r.id, r.name, 'income' AS kind, a.id AS area FROM current_entities r JOIN current_entities a ON a.incomeLevelvalue = r.name
    WHERE r.regionvalue = 'Aggregates' AND a.regionvalue IS DISTINCT FROM 'Aggregates'
    UNION ALL
    SELECT r.id, r.name, 'region', a.id FROM current_entities r JOIN current_entities a
        ON trim(a.regionvalue) || ' (all income levels)' = r.name
    WHERE r.regionvalue = 'Aggregates' AND a.regionvalue IS DISTINCT FROM 'Aggregates')
SELECT m.id, m.kind, p.Year, any_value(m.name) AS name, any_value(p.Value) AS reported, count(q.Value) AS areas,
       CAST(sum(q.Value) AS DECIMAL(38,4)) AS total,
       CASE WHEN sum(q.Value) <> 0 THEN CAST(any_value(p.Value) - sum(q.Value) AS DOUBLE) / CAST(sum(q.Value) AS DOUBLE) * 100 END
           AS difference_pct
FROM members m JOIN panel p ON p.CountryCode = m.id LEFT JOIN panel q ON q.CountryCode = m.area AND q.Year = p.Year
GROUP BY m.id, m.kind, p.Year""")
