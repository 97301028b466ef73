"""Questions about the current entity dimension: tiers, regions and counts.

All of them start from the current entities (one row per id, an aggregation of
the feed records) and end in small aggregates. Tiers and regions compare as
exact strings: case, accents and trailing spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyze.operators.current import StoredTables, current_entities
from panelyze.plans.common_sql import FEED_CTES_SQL, with_ctes
from panelyze.sources.tables import read_table

UPPER_MIDDLE = "Upper middle income"
LOW = "Low income"
HIGH = "High income"

# Fixed metric labels of the two metric rows, kept word for word.
UPPER_MIDDLE_METRIC_TEXT = "count of countries with income level of 'Upper middle income'?"
LOW_INCOME_METRIC_TEXT = "count of countries with income level of 'Low income' per region."


def load_current_entities(spark: SparkSession, source_dir: str | StoredTables, with_source: bool = False) -> DataFrame:
    """Current entities of a source folder, or those stored already."""
    if isinstance(source_dir, StoredTables):
        return source_dir.entities
    return current_entities(read_table(spark, source_dir, "entity_pages"), with_source)


def in_tier(entities: DataFrame, tier: str) -> DataFrame:
    return entities.where(F.col("incomeLevelvalue") == F.lit(tier))


# ---------------------------------------------------------------- listings

def entities_in_tier(spark: SparkSession, source_dir: str, tier: str = UPPER_MIDDLE) -> DataFrame:
    """Names of the current entities in one income tier; equal names repeat."""
    return in_tier(load_current_entities(spark, source_dir), tier).select(F.col("name").alias("CountryName"))


ENTITIES_IN_TIER_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT name AS CountryName FROM current_entities WHERE incomeLevelvalue = 'Upper middle income'""")


def tier_members_by_region(spark: SparkSession, source_dir: str, tier: str = LOW) -> DataFrame:
    """Distinct (region, name) pairs of the current entities in one tier."""
    members = in_tier(load_current_entities(spark, source_dir), tier)
    return members.select(F.col("regionvalue").alias("Region"), F.col("name").alias("Country")).distinct()


TIER_MEMBERS_BY_REGION_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT DISTINCT regionvalue AS Region, name AS Country FROM current_entities
WHERE incomeLevelvalue = 'Low income'""")


# ---------------------------------------------------------------- leaders

def _top_groups(counted: DataFrame, measure: str) -> DataFrame:
    # Rank 1 with ties: an equi-join on the maximum instead of a window over one
    # partition. Both sides are per-region aggregates, so they stay small.
    best = counted.agg(F.max(measure).alias(measure))
    return counted.join(best, measure, "inner")


def leading_region_df(entities: DataFrame, tier: str = HIGH) -> DataFrame:
    counted = (in_tier(entities, tier).groupBy("regionvalue")
               .agg(F.count("name").alias("_n")))
    return _top_groups(counted, "_n").select(F.col("regionvalue").alias("Region"))


def leading_region(spark: SparkSession, source_dir: str, tier: str = HIGH) -> DataFrame:
    """The region, or tied regions, with the most current entities in a tier."""
    return leading_region_df(load_current_entities(spark, source_dir), tier)


LEADING_REGION_SQL = with_ctes(FEED_CTES_SQL, query="""
, counted AS (SELECT regionvalue, count(name) AS n FROM current_entities
              WHERE incomeLevelvalue = 'High income' GROUP BY regionvalue)
SELECT regionvalue AS Region FROM counted WHERE n = (SELECT max(n) FROM counted)""")


def leading_region_by_share_df(entities: DataFrame, tier: str = HIGH) -> DataFrame:
    named = F.col("name").isNotNull()
    counted = entities.groupBy("regionvalue").agg(
        F.count_if(named & (F.col("incomeLevelvalue") == F.lit(tier))).alias("_hits"),
        F.count_if(named).alias("_all"))
    # Exact fractions: counts as decimals divide to 18 places, enough to tell any
    # two different fractions with denominators below 10^9 apart.
    share = counted.withColumn(
        "_share", F.when(F.col("_all") > 0,
                         F.col("_hits").cast("decimal(20,0)") / F.col("_all").cast("decimal(20,0)")))
    return _top_groups(share.where(F.col("_share").isNotNull()), "_share").select(
        F.col("regionvalue").alias("Region"))


def leading_region_by_share(spark: SparkSession, source_dir: str, tier: str = HIGH) -> DataFrame:
    """The region, or tied regions, whose share of entities in a tier is largest."""
    return leading_region_by_share_df(load_current_entities(spark, source_dir), tier)


LEADING_REGION_BY_SHARE_SQL = with_ctes(FEED_CTES_SQL, query="""
, counted AS (SELECT regionvalue,
                     count(name) FILTER (WHERE incomeLevelvalue = 'High income') AS hits,
                     count(name) AS total
              FROM current_entities GROUP BY regionvalue),
shares AS (SELECT regionvalue, hits, total FROM counted WHERE total > 0)
SELECT regionvalue AS Region FROM shares s
WHERE NOT EXISTS (SELECT 1 FROM shares o WHERE o.hits * s.total > s.hits * o.total)""")


# ---------------------------------------------------------------- counts and metrics

def entity_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of current entities: the distinct ids among records of valid pages."""
    entities = load_current_entities(spark, source_dir)
    return entities.agg(F.count(F.lit(1)).alias("row_count"))


ENTITY_ROW_COUNT_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT count(*) AS row_count FROM current_entities""")


def tier_region_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current entities cross-tabulated by region and income tier."""
    entities = load_current_entities(spark, source_dir)
    return entities.groupBy(F.col("regionvalue").alias("Region"),
                            F.col("incomeLevelvalue").alias("IncomeLevel")).agg(
        F.count(F.lit(1)).alias("entities"))


TIER_REGION_COUNTS_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT regionvalue AS Region, incomeLevelvalue AS IncomeLevel, count(*) AS entities
FROM current_entities GROUP BY ALL""")


def _metric(entities: DataFrame, tier: str, text: str) -> DataFrame:
    return entities.agg(F.count_if(F.col("incomeLevelvalue") == F.lit(tier)).alias("_n")).select(
        F.lit(text).alias("metric"), F.col("_n").cast("string").alias("answer"))


def upper_middle_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric row: the number of current entities in 'Upper middle income', as text."""
    return _metric(load_current_entities(spark, source_dir), UPPER_MIDDLE, UPPER_MIDDLE_METRIC_TEXT)


UPPER_MIDDLE_METRIC_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT 'count of countries with income level of ''Upper middle income''?' AS metric,
       CAST(count(*) FILTER (WHERE incomeLevelvalue = 'Upper middle income') AS VARCHAR) AS answer
FROM current_entities""")


def low_income_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric row: the number of current entities in 'Low income' over all regions."""
    return _metric(load_current_entities(spark, source_dir), LOW, LOW_INCOME_METRIC_TEXT)


LOW_INCOME_METRIC_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT 'count of countries with income level of ''Low income'' per region.' AS metric,
       CAST(count(*) FILTER (WHERE incomeLevelvalue = 'Low income') AS VARCHAR) AS answer
FROM current_entities""")


def low_income_metric_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric rows per region: the number of current entities in 'Low income'."""
    entities = in_tier(load_current_entities(spark, source_dir), LOW)
    return entities.groupBy(F.col("regionvalue").alias("Region")).agg(
        F.count(F.lit(1)).alias("_n")).select(
        "Region", F.lit(LOW_INCOME_METRIC_TEXT).alias("metric"), F.col("_n").cast("string").alias("answer"))


LOW_INCOME_METRIC_BY_REGION_SQL = with_ctes(FEED_CTES_SQL, query="""
SELECT regionvalue AS Region,
       'count of countries with income level of ''Low income'' per region.' AS metric,
       CAST(count(*) AS VARCHAR) AS answer
FROM current_entities WHERE incomeLevelvalue = 'Low income' GROUP BY regionvalue""")
