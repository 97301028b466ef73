"""Questions about economic output: regional totals, shares, ranks and growth.

The panel (current observations of economic output, one per area and year) is
joined to the current entities on code = id. The entity side is an aggregate of
the feed, far smaller than the fact side; adaptive execution broadcasts it when
its measured size is below the broadcast threshold and falls back to a
sort-merge join (with skew splitting) otherwise. Group totals are aggregated
(partial aggregation before the shuffle) and joined back instead of computed as
unbounded windows, so a huge region never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.functions.cells import compat_measure, tier_rank
from panelyze.operators.current import StoredTables, panel
from panelyze.operators.prefix import running_sum
from panelyze.operators.ranking import top_k_with_ties
from panelyze.operators.series import growth
from panelyze.plans.common_sql import FEED_CTES_SQL, SHEET_CTES_SQL, with_ctes
from panelyze.plans.entities import load_current_entities
from panelyze.schemas import VALUE_TYPE
from panelyze.sources.tables import read_table

ENTITY_ATTRS = ["id", "name", "regionvalue", "incomeLevelvalue"]


def load_panel(spark: SparkSession, source_dir: str | StoredTables, years: range | list[int] | None = None,
               named: bool = True) -> DataFrame:
    """The panel of a source folder, or the one stored already; ``years`` restricts it.
    Questions that need no area names or dates are cheaper without: ``named`` False."""
    if isinstance(source_dir, StoredTables):
        if years is None:
            return source_dir.panel
        year = F.col("Year")
        return source_dir.panel.where(year.between(years[0], years[-1]) if isinstance(years, range) else year.isin(years))
    return panel(read_table(spark, source_dir, "indicator_sheets"), years, named)


def since(year: int) -> range:
    """All years from ``year`` on."""
    return range(year, 10_000)


def enrich(panel_rows: DataFrame, entities: DataFrame) -> DataFrame:
    """Inner join of panel rows to current entities on CountryCode = id."""
    dim = entities.select(*ENTITY_ATTRS)
    return panel_rows.join(dim, panel_rows["CountryCode"] == dim["id"], "inner")


def load_enriched(spark: SparkSession, source_dir: str | StoredTables, years: range | list[int] | None = None,
                  named: bool = True) -> DataFrame:
    return enrich(load_panel(spark, source_dir, years, named), load_current_entities(spark, source_dir))


def _with_group_totals(spark: SparkSession, source_dir: str | StoredTables, group: list[str], out: str,
                      years: range | None = None, named: bool = True) -> DataFrame:
    """Enriched panel rows with ``out``, the sum of ``Value`` over their ``group``.

    The totals are reduced before they are shuffled and joined back, so a huge group
    never sits in one task. Rows and totals are loaded by two equal plans, of which Spark
    runs the sheets' part once; joining one DataFrame with itself would hide that they are equal.
    """
    rows, again = (load_enriched(spark, source_dir, years, named) for _ in range(2))
    totals = again.groupBy(*group).agg(F.sum("Value").alias(out))
    return rows.join(totals, [rows[g].eqNullSafe(totals[g]) for g in group]).select(rows["*"], totals[out])


# ---------------------------------------------------------------- enrichment and totals

def enriched_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economic output observations with the region and tier of their entity."""
    return load_enriched(spark, source_dir).select(
        "CountryCode", "Year", "Value", "CountryName", "name", "regionvalue", "incomeLevelvalue")


ENRICHED_OBSERVATIONS_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT p.CountryCode, p.Year, p.Value, p.CountryName, e.name, e.regionvalue, e.incomeLevelvalue
FROM panel p JOIN current_entities e ON p.CountryCode = e.id""")


def regional_totals(spark: SparkSession, source_dir: str, from_year: int = 2017) -> DataFrame:
    """For each area-year from ``from_year`` on, the total output of its region in
    that year; ordered by year, income tier label and name."""
    with_total = _with_group_totals(spark, source_dir, ["regionvalue", "Year"], "cumulative_sum", since(from_year))
    return with_total.select(
        "Year", F.col("regionvalue").alias("region"), F.col("incomeLevelvalue").alias("IncomeValue"),
        "CountryName", F.col("cumulative_sum").cast(VALUE_TYPE).alias("cumulative_sum"),
    ).orderBy(F.col("Year").asc_nulls_first(), F.col("IncomeValue").asc_nulls_first(),
              F.col("CountryName").asc_nulls_first())


REGIONAL_TOTALS_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT p.Year, e.regionvalue AS region, e.incomeLevelvalue AS IncomeValue, p.CountryName,
       CAST(sum(p.Value) OVER (PARTITION BY e.regionvalue, p.Year) AS DECIMAL(38,4)) AS cumulative_sum
FROM panel p JOIN current_entities e ON p.CountryCode = e.id
WHERE p.Year >= 2017
ORDER BY Year NULLS FIRST, IncomeValue NULLS FIRST, CountryName NULLS FIRST""")


def regional_running_totals(spark: SparkSession, source_dir: str, from_year: int = 2017) -> DataFrame:
    """Running output within each region and year, from the lowest income tier to
    the highest, then by name and code; the last row of a group is its total."""
    joined = load_enriched(spark, source_dir, since(from_year)).withColumn(
        "_tier_rank", tier_rank("incomeLevelvalue"))
    order = [F.col("_tier_rank").asc_nulls_first(), F.col("CountryName").asc_nulls_first(),
             F.col("CountryCode").asc_nulls_first()]
    summed = running_sum(joined, ["regionvalue", "Year"], order, "Value", "running_sum")
    return summed.select("Year", F.col("regionvalue").alias("region"),
                         F.col("incomeLevelvalue").alias("IncomeValue"), "CountryName", "CountryCode",
                         F.col("running_sum").cast(VALUE_TYPE).alias("running_sum"))


REGIONAL_RUNNING_TOTALS_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT p.Year, e.regionvalue AS region, e.incomeLevelvalue AS IncomeValue, p.CountryName, p.CountryCode,
       CAST(sum(p.Value) OVER (
           PARTITION BY e.regionvalue, p.Year
           ORDER BY CASE e.incomeLevelvalue WHEN 'Low income' THEN 1 WHEN 'Lower middle income' THEN 2
                         WHEN 'Upper middle income' THEN 3 WHEN 'High income' THEN 4 ELSE 5 END,
                    p.CountryName NULLS FIRST, p.CountryCode NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_sum
FROM panel p JOIN current_entities e ON p.CountryCode = e.id
WHERE p.Year >= 2017""")


def region_share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's share of its region's output in each year."""
    with_total = _with_group_totals(spark, source_dir, ["regionvalue", "Year"], "region_total", named=False)
    return with_total.select(
        "CountryCode", "Year", F.col("regionvalue").alias("Region"), "Value",
        F.col("region_total").cast(VALUE_TYPE).alias("region_total"),
        F.when(F.col("region_total") != 0,
               F.col("Value").cast("double") / F.col("region_total").cast("double")).alias("share"))


REGION_SHARE_OF_TOTAL_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, j AS (SELECT p.CountryCode, p.Year, e.regionvalue AS Region, p.Value,
               sum(p.Value) OVER (PARTITION BY e.regionvalue, p.Year) AS region_total
        FROM panel p JOIN current_entities e ON p.CountryCode = e.id)
SELECT CountryCode, Year, Region, Value, CAST(region_total AS DECIMAL(38,4)) AS region_total,
       CASE WHEN region_total <> 0 THEN CAST(Value AS DOUBLE) / CAST(region_total AS DOUBLE) END AS share
FROM j""")


def region_tier_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total output and contributing areas per region, income tier and year."""
    joined = load_enriched(spark, source_dir, named=False)
    return joined.groupBy(F.col("regionvalue").alias("Region"), F.col("incomeLevelvalue").alias("IncomeLevel"),
                          "Year").agg(F.sum("Value").cast(VALUE_TYPE).alias("total"),
                                      F.count(F.lit(1)).alias("areas"))


REGION_TIER_YEAR_TOTALS_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT e.regionvalue AS Region, e.incomeLevelvalue AS IncomeLevel, p.Year,
       CAST(sum(p.Value) AS DECIMAL(38,4)) AS total, count(*) AS areas
FROM panel p JOIN current_entities e ON p.CountryCode = e.id GROUP BY ALL""")


def regional_total_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year percent change of each region's total output."""
    joined = load_enriched(spark, source_dir, named=False)
    totals = joined.groupBy("regionvalue", "Year").agg(F.sum("Value").cast(VALUE_TYPE).alias("total"))
    grown = growth(totals, ["regionvalue"], "Year", "total", "pct_change", consecutive=True)
    return grown.select(F.col("regionvalue").alias("Region"), "Year", "total", "pct_change")


REGIONAL_TOTAL_GROWTH_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, t AS (SELECT e.regionvalue AS Region, p.Year, CAST(sum(p.Value) AS DECIMAL(38,4)) AS total
        FROM panel p JOIN current_entities e ON p.CountryCode = e.id GROUP BY ALL)
SELECT a.Region, a.Year, a.total,
       CASE WHEN b.total <> 0 THEN CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) * 100 END
           AS pct_change
FROM t a LEFT JOIN t b ON a.Region IS NOT DISTINCT FROM b.Region AND b.Year = a.Year - 1""")


# ---------------------------------------------------------------- rankings

def top_k_by_region_year(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k largest economies of every region in every year, ties kept."""
    joined = load_enriched(spark, source_dir)
    ranked = top_k_with_ties(joined, ["regionvalue", "Year"], [F.col("Value").desc()], k)
    return ranked.select(F.col("regionvalue").alias("Region"), "Year", "CountryCode", "CountryName",
                         "Value", "ranking")


TOP_K_BY_REGION_YEAR_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT Region, Year, CountryCode, CountryName, Value, ranking FROM (
    SELECT e.regionvalue AS Region, p.Year, p.CountryCode, p.CountryName, p.Value,
           CAST(rank() OVER (PARTITION BY e.regionvalue, p.Year ORDER BY p.Value DESC) AS INTEGER) AS ranking
    FROM panel p JOIN current_entities e ON p.CountryCode = e.id)
WHERE ranking <= 3""")


def bottom_k_by_region_df(panel_rows: DataFrame, entities: DataFrame, year: int = 2017, k: int = 3) -> DataFrame:
    joined = enrich(panel_rows.where(F.col("Year") == year), entities)
    rounded = joined.withColumn("GDPValue", F.round("Value", 0).cast("decimal(38,0)"))
    grouped = rounded.groupBy(F.col("regionvalue").alias("Region"), "CountryName", "GDPValue").agg(
        F.sum("GDPValue").alias("_measure"))
    ranked = top_k_with_ties(grouped, ["Region"], [F.col("_measure").asc_nulls_first()], k)
    return ranked.select("Region", "CountryName", "GDPValue", "ranking")


def bottom_k_by_region(spark: SparkSession, source_dir: str, year: int = 2017, k: int = 3) -> DataFrame:
    """The k smallest economies of each region in one year, ties kept, on output
    rounded to whole units. Rows sharing region, name and rounded value form one
    group whose rank uses their summed value."""
    entities = load_current_entities(spark, source_dir)
    return bottom_k_by_region_df(load_panel(spark, source_dir, [year]), entities, year, k)


# ---------------------------------------------------------------- growth

def _panel_growth(spark: SparkSession, source_dir: str, consecutive: bool) -> DataFrame:
    rows = load_panel(spark, source_dir)
    grown = growth(rows, ["CountryCode"], "Year", "Value", "PercChange", consecutive=consecutive)
    return grown.select(F.col("CountryName").alias("Country"), "CountryCode", "Year",
                        F.col("Value").alias("GDPValue"), "PercChange")


def period_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent change of output from each area's previous observation, whatever
    the gap in years; roll-ups and areas missing from the feed included."""
    return _panel_growth(spark, source_dir, consecutive=False).orderBy(
        F.col("Country").asc_nulls_first(), F.col("Year").asc_nulls_first(),
        F.col("PercChange").asc_nulls_first())


PERIOD_GROWTH_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, s AS (SELECT CountryName AS Country, CountryCode, Year, Value AS GDPValue,
               lag(Value) OVER (PARTITION BY CountryCode ORDER BY Year) AS prev
        FROM panel)
SELECT Country, CountryCode, Year, GDPValue,
       CASE WHEN prev <> 0 THEN CAST(GDPValue - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS PercChange
FROM s ORDER BY Country NULLS FIRST, Year NULLS FIRST, PercChange NULLS FIRST""")


def period_growth_consecutive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year percent change of output per area; null after a missing year."""
    return _panel_growth(spark, source_dir, consecutive=True)


PERIOD_GROWTH_CONSECUTIVE_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT a.CountryName AS Country, a.CountryCode, a.Year, a.Value AS GDPValue,
       CASE WHEN b.Value <> 0 THEN CAST(a.Value - b.Value AS DOUBLE) / CAST(b.Value AS DOUBLE) * 100 END
           AS PercChange
FROM panel a LEFT JOIN panel b ON a.CountryCode IS NOT DISTINCT FROM b.CountryCode AND b.Year = a.Year - 1""")


def growth_between_years(spark: SparkSession, source_dir: str, from_year: int = 2000,
                         to_year: int = 2020) -> DataFrame:
    """Compound annual growth of output per area between two years."""
    if from_year >= to_year:
        raise ValueError("from_year must be before to_year")
    rows = load_panel(spark, source_dir, [from_year, to_year], named=False)
    ends = rows.groupBy("CountryCode").agg(
        F.max(F.when(F.col("Year") == from_year, F.col("Value"))).alias("start_value"),
        F.max(F.when(F.col("Year") == to_year, F.col("Value"))).alias("end_value"))
    ends = ends.where(F.col("start_value").isNotNull() & F.col("end_value").isNotNull())
    ratio = F.col("end_value").cast("double") / F.col("start_value").cast("double")
    cagr = F.when((F.col("start_value") != 0) & (ratio >= 0),
                  F.pow(ratio, F.lit(1.0 / (to_year - from_year))) - F.lit(1.0))
    return ends.select("CountryCode", "start_value", "end_value", cagr.alias("cagr"))


GROWTH_BETWEEN_YEARS_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, e AS (SELECT CountryCode,
               max(Value) FILTER (WHERE Year = 2000) AS start_value,
               max(Value) FILTER (WHERE Year = 2020) AS end_value
        FROM panel GROUP BY CountryCode)
SELECT CountryCode, start_value, end_value,
       CASE WHEN start_value <> 0 AND CAST(end_value AS DOUBLE) / CAST(start_value AS DOUBLE) >= 0
            THEN pow(CAST(end_value AS DOUBLE) / CAST(start_value AS DOUBLE), 1.0 / 20) - 1 END AS cagr
FROM e WHERE start_value IS NOT NULL AND end_value IS NOT NULL""")


def tier_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of output per income tier and year.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks,
    so no group is ever gathered whole.
    """
    joined = load_enriched(spark, source_dir, named=False)
    q = F.percentile_approx(F.col("Value").cast("double"), [0.5, 0.9], accuracy)
    out = joined.groupBy(F.col("incomeLevelvalue").alias("IncomeLevel"), "Year").agg(
        F.count(F.lit(1)).alias("areas"), q.alias("_q"))
    return out.select("IncomeLevel", "Year", "areas", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def measure_cast_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lossy legacy cast of output values: through a 32-bit float into
    DECIMAL(16,4) and DECIMAL(16,0), null where the value does not fit."""
    rows = load_panel(spark, source_dir, named=False)
    return rows.select("CountryCode", "Year", "Value",
                       compat_measure("Value", 4).alias("value4"),
                       compat_measure("Value", 0).alias("value0"))


MEASURE_CAST_COMPAT_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, f AS (SELECT CountryCode, Year, Value, CAST(CAST(Value AS VARCHAR) AS FLOAT) AS f FROM panel)
SELECT CountryCode, Year, Value,
       CASE WHEN abs(f) < 1e12 THEN CAST(CAST(f AS DOUBLE) AS DECIMAL(16,4)) END AS value4,
       CASE WHEN abs(round(CAST(f AS DOUBLE))) < 1e16 THEN CAST(round(CAST(f AS DOUBLE)) AS DECIMAL(16,0)) END AS value0
FROM f""")


def region_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year with any reporting area: how many of the region's
    current entities report economic output, out of all its current entities."""
    entity_rows = load_current_entities(spark, source_dir)
    sizes = entity_rows.groupBy("regionvalue").agg(F.count(F.lit(1)).alias("entities"))
    reporting = enrich(load_panel(spark, source_dir, named=False), entity_rows).groupBy("regionvalue", "Year").agg(
        F.count(F.lit(1)).alias("reporting"))
    joined = reporting.join(sizes, reporting["regionvalue"].eqNullSafe(sizes["regionvalue"]), "inner")
    return joined.select(reporting["regionvalue"].alias("Region"), "Year", "entities", "reporting",
                         (F.col("reporting") / F.col("entities")).alias("share"))


REGION_YEAR_COVERAGE_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, sizes AS (SELECT regionvalue, count(*) AS entities FROM current_entities GROUP BY regionvalue),
rep AS (SELECT e.regionvalue, p.Year, count(*) AS reporting
        FROM panel p JOIN current_entities e ON p.CountryCode = e.id GROUP BY ALL)
SELECT r.regionvalue AS Region, r.Year, s.entities, r.reporting, CAST(r.reporting AS DOUBLE) / s.entities AS share
FROM rep r JOIN sizes s ON r.regionvalue IS NOT DISTINCT FROM s.regionvalue""")


def tier_output_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per income tier and year: total economic output of the tier's areas and
    its share of that year's output over all areas with an entity."""
    joined = load_enriched(spark, source_dir, named=False)
    per_tier = joined.groupBy(F.col("incomeLevelvalue").alias("IncomeLevel"), "Year").agg(
        F.sum("Value").cast(VALUE_TYPE).alias("total"), F.count(F.lit(1)).alias("areas"))
    # A year has a row per tier by now, so a window over it is small.
    out = per_tier.withColumn("_year_total", F.sum("total").over(Window.partitionBy("Year")))
    return out.select("IncomeLevel", "Year", "total", "areas",
                      F.when(F.col("_year_total") != 0,
                             F.col("total").cast("double") / F.col("_year_total").cast("double")).alias("share"))


TIER_OUTPUT_SHARE_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, t AS (SELECT e.incomeLevelvalue AS IncomeLevel, p.Year, CAST(sum(p.Value) AS DECIMAL(38,4)) AS total,
               count(*) AS areas
        FROM panel p JOIN current_entities e ON p.CountryCode = e.id GROUP BY ALL)
SELECT IncomeLevel, Year, total, areas,
       CASE WHEN sum(total) OVER (PARTITION BY Year) <> 0
            THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY Year) AS DOUBLE) END AS share
FROM t""")


def running_totals_by_tier(spark: SparkSession, source_dir: str, from_year: int = 2017) -> DataFrame:
    """Per region and year from ``from_year`` on: each income tier's output
    subtotal and area count, with the running output from the lowest tier to
    the highest (other labels after, by label); the last row is the region's
    total. Areas are summed per tier first, so the running sum only sees a few
    rows per region and year, however many areas a region holds."""
    joined = load_enriched(spark, source_dir, since(from_year), named=False)
    per_tier = joined.groupBy(F.col("regionvalue").alias("region"), "Year",
                              F.col("incomeLevelvalue").alias("IncomeLevel")).agg(
        F.sum("Value").cast(VALUE_TYPE).alias("tier_total"), F.count(F.lit(1)).alias("areas"))
    within = (Window.partitionBy("region", "Year")
              .orderBy(tier_rank("IncomeLevel"), F.col("IncomeLevel").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_tier.select("region", "Year", "IncomeLevel", "tier_total", "areas",
                           F.sum("tier_total").over(within).cast(VALUE_TYPE).alias("running_total"))


RUNNING_TOTALS_BY_TIER_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, t AS (SELECT e.regionvalue AS region, p.Year, e.incomeLevelvalue AS IncomeLevel,
               sum(p.Value) AS tier_total, count(*) AS areas
        FROM panel p JOIN current_entities e ON p.CountryCode = e.id
        WHERE p.Year >= 2017 GROUP BY ALL)
SELECT region, Year, IncomeLevel, CAST(tier_total AS DECIMAL(38,4)) AS tier_total, areas,
       CAST(sum(tier_total) OVER (
           PARTITION BY region, Year
           ORDER BY CASE IncomeLevel WHEN 'Low income' THEN 1 WHEN 'Lower middle income' THEN 2
                         WHEN 'Upper middle income' THEN 3 WHEN 'High income' THEN 4 ELSE 5 END,
                    IncomeLevel NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total
FROM t""")


def fastest_growing_by_region(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Per region and year, the k areas with the largest year-on-year growth of
    economic output (previous year present and non-zero), ties kept."""
    entities = load_current_entities(spark, source_dir)
    grown = growth(load_panel(spark, source_dir), ["CountryCode"], "Year", "Value", "pct_change",
                   consecutive=True).where(F.col("pct_change").isNotNull())
    joined = enrich(grown, entities)
    ranked = top_k_with_ties(joined, ["regionvalue", "Year"], [F.col("pct_change").desc()], k)
    return ranked.select(F.col("regionvalue").alias("Region"), "Year", "CountryCode", "CountryName",
                         "pct_change", "ranking")


FASTEST_GROWING_BY_REGION_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, g AS (SELECT a.CountryCode, a.CountryName, a.Year,
               CAST(a.Value - b.Value AS DOUBLE) / CAST(b.Value AS DOUBLE) * 100 AS pct_change
        FROM panel a JOIN panel b ON a.CountryCode IS NOT DISTINCT FROM b.CountryCode AND b.Year = a.Year - 1
        WHERE b.Value <> 0),
r AS (SELECT e.regionvalue AS Region, g.Year, g.CountryCode, g.CountryName, g.pct_change,
             CAST(rank() OVER (PARTITION BY e.regionvalue, g.Year ORDER BY g.pct_change DESC) AS INTEGER) AS ranking
      FROM g JOIN current_entities e ON g.CountryCode = e.id)
SELECT * FROM r WHERE ranking <= 3""")
