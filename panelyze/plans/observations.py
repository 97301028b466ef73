"""Questions about observations across all indicators and releases.

Release values are per (area, indicator, year, release); comparing a release
with the previous one is a short window over at most a handful of releases per
key, so partitions stay small however many areas there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyze.functions.cells import percent_change
from panelyze.operators.current import current_entities, current_observations
from panelyze.operators.series import gaps, growth
from panelyze.plans.common_sql import FEED_CTES_SQL, SHEET_CTES_SQL, with_ctes
from panelyze.plans.feed import area_notes_current
from panelyze.sources import sheets as sheet_source
from panelyze.sources.tables import read_table

SERIES = ["CountryCode", "IndicatorCode"]


def load_current(spark: SparkSession, source_dir: str, near: list[str] | None = None) -> DataFrame:
    """Current observations of all indicators, without dates and area names."""
    return current_observations(read_table(spark, source_dir, "indicator_sheets"), named=False, near=near)


def latest_value_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent observed year and value, first year and year count of every series."""
    cur = load_current(spark, source_dir)
    return cur.groupBy(*SERIES).agg(
        F.max("Year").alias("last_year"), F.max_by("Value", "Year").alias("last_value"),
        F.min("Year").alias("first_year"), F.count(F.lit(1)).alias("years"))


LATEST_VALUE_PER_SERIES_SQL = with_ctes(SHEET_CTES_SQL, query="""
SELECT CountryCode, IndicatorCode, max(Year) AS last_year, arg_max(Value, Year) AS last_value,
       min(Year) AS first_year, count(*) AS years
FROM current_observations GROUP BY ALL""")


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas reporting each indicator in each year, their share of all areas that
    ever report it, and the indicator's catalog name."""
    series = load_current(spark, source_dir).groupBy(*SERIES).agg(F.collect_set("Year").alias("_years"))
    # Besides its years each area counts once under no year, which gives all areas of the indicator.
    years = F.explode(F.concat("_years", F.array(F.lit(None).cast("int")))).alias("Year")
    per_year = series.select(*SERIES, years).groupBy("IndicatorCode", "Year").agg(F.count("CountryCode").alias("areas"))
    ever = F.max(F.when(F.col("Year").isNull(), F.col("areas"))).over(Window.partitionBy("IndicatorCode"))
    catalog = read_table(spark, source_dir, "indicator_catalog").select(
        F.col("INDICATOR_CODE").alias("IndicatorCode"), F.col("INDICATOR_NAME").alias("IndicatorName"))
    out = per_year.withColumn("_ever", ever).where("Year is not null").join(catalog, "IndicatorCode", "left")
    return out.select("IndicatorCode", "Year", "IndicatorName", "areas",
                      F.when(F.col("_ever") > 0, F.col("areas") / F.col("_ever")).alias("share"))


INDICATOR_COVERAGE_SQL = with_ctes(SHEET_CTES_SQL, query="""
, y AS (SELECT IndicatorCode, Year, count(DISTINCT CountryCode) AS areas FROM current_observations GROUP BY ALL),
ev AS (SELECT IndicatorCode, count(DISTINCT CountryCode) AS ever FROM current_observations GROUP BY ALL)
SELECT y.IndicatorCode, y.Year, c.INDICATOR_NAME AS IndicatorName, y.areas,
       CASE WHEN ev.ever > 0 THEN CAST(y.areas AS DOUBLE) / ev.ever END AS share
FROM y JOIN ev USING (IndicatorCode) LEFT JOIN indicator_catalog c ON c.INDICATOR_CODE = y.IndicatorCode""")


def indicator_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent change from the previous observation of every area and indicator series."""
    cur = load_current(spark, source_dir)
    grown = growth(cur, SERIES, "Year", "Value", "pct_change")
    return grown.select(*SERIES, "Year", "Value", F.col("_prev_period").alias("prev_year"), "pct_change")


INDICATOR_GROWTH_SQL = with_ctes(SHEET_CTES_SQL, query="""
, s AS (SELECT CountryCode, IndicatorCode, Year, Value,
               lag(Year) OVER w AS prev_year, lag(Value) OVER w AS prev
        FROM current_observations WINDOW w AS (PARTITION BY CountryCode, IndicatorCode ORDER BY Year))
SELECT CountryCode, IndicatorCode, Year, Value, prev_year,
       CASE WHEN prev <> 0 THEN CAST(Value - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS pct_change
FROM s""")


def indicator_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every two indicators over the areas and years that report both.

    Null where either indicator has one value throughout. An area and year holds at most one
    value per indicator, so its values fit in a list and are paired where they are; only sums
    of pairs are sent. Each indicator's smallest value is taken off before values become
    doubles, so that small changes of large values keep their digits.
    """
    current = load_current(spark, source_dir, near=["CountryCode"]).where("CountryCode is not null")
    smallest = current.groupBy("IndicatorCode").agg(F.min("Value").alias("_smallest"))
    values = current.join(F.broadcast(smallest), "IndicatorCode").withColumn("Value", (F.col("Value") - F.col("_smallest")).cast("double"))
    held = values.groupBy("CountryCode", "Year").agg(F.collect_list(F.struct("IndicatorCode", "Value")).alias("_held"))
    first = held.select("_held", F.explode("_held").alias("_a"))
    both = first.select("_a", F.explode(F.filter("_held", lambda other: other["IndicatorCode"] > F.col("_a.IndicatorCode"))).alias("_b"))
    pairs = both.select(F.col("_a.IndicatorCode").alias("IndicatorA"), F.col("_b.IndicatorCode").alias("IndicatorB"),
                        F.col("_a.Value").alias("A"), F.col("_b.Value").alias("B")).groupBy("IndicatorA", "IndicatorB").agg(
        F.count("*").alias("points"), F.covar_pop("A", "B").alias("together"), F.stddev_pop("A").alias("a"), F.stddev_pop("B").alias("b"))
    ratio = F.try_divide(F.try_divide("together", "a"), F.col("b"))
    bounded = F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return pairs.select("IndicatorA", "IndicatorB", "points", bounded.alias("correlation"))


INDICATOR_CORRELATIONS_SQL = with_ctes(SHEET_CTES_SQL, query="""
SELECT a.IndicatorCode AS IndicatorA, b.IndicatorCode AS IndicatorB, count(*) AS points,
       CASE WHEN min(a.Value) < max(a.Value) AND min(b.Value) < max(b.Value)
            THEN corr(CAST(a.Value AS DOUBLE), CAST(b.Value AS DOUBLE)) END AS correlation
FROM current_observations a JOIN current_observations b
  ON a.CountryCode = b.CountryCode AND a.Year = b.Year AND a.IndicatorCode < b.IndicatorCode
GROUP BY ALL""")


# ---------------------------------------------------------------- releases

def release_values(sheets: DataFrame) -> DataFrame:
    """Per (area, indicator, year, release) the largest value observed that day,
    with the same key's value and date in its previous release."""
    lines = sheet_source.data_lines(sheets).select(
        F.col("country_code").alias("CountryCode"), F.col("indicator_code").alias("IndicatorCode"), "load_date", *sheet_source.year_columns(sheets))
    per_release = sheet_source.best_cells(
        lines, [*SERIES, "load_date"], lambda value: F.max(F.when(value.isNotNull(), F.struct(value.alias("value")))), near=SERIES)
    window = Window.partitionBy("CountryCode", "IndicatorCode", "Year").orderBy("load_date")
    return (per_release.withColumn("prev_value", F.lag("value").over(window))
            .withColumn("prev_load_date", F.lag("load_date").over(window)))


_RELEASE_VALUES_SQL = """
release_values AS (
    SELECT CountryCode, IndicatorCode, Year, load_date, max(Value) AS value
    FROM observations GROUP BY ALL
),
compared AS (
    SELECT *, lag(value) OVER w AS prev_value, lag(load_date) OVER w AS prev_load_date
    FROM release_values WINDOW w AS (PARTITION BY CountryCode, IndicatorCode, Year ORDER BY load_date)
)"""


def release_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per indicator and release: values new, revised and unchanged against the
    previous release, and the number of areas."""
    rel = release_values(read_table(spark, source_dir, "indicator_sheets"))
    is_new = F.col("prev_load_date").isNull()
    return rel.groupBy("IndicatorCode", "load_date").agg(
        F.count_if(is_new).alias("new_values"),
        F.count_if(~is_new & (F.col("value") != F.col("prev_value"))).alias("revised_values"),
        F.count_if(~is_new & (F.col("value") == F.col("prev_value"))).alias("unchanged_values"),
        F.count_distinct("CountryCode").alias("areas"))


RELEASE_CHANGE_SUMMARY_SQL = with_ctes(SHEET_CTES_SQL, _RELEASE_VALUES_SQL, query="""
SELECT IndicatorCode, load_date,
       count(*) FILTER (WHERE prev_load_date IS NULL) AS new_values,
       count(*) FILTER (WHERE prev_load_date IS NOT NULL AND value <> prev_value) AS revised_values,
       count(*) FILTER (WHERE prev_load_date IS NOT NULL AND value = prev_value) AS unchanged_values,
       count(DISTINCT CountryCode) AS areas
FROM compared GROUP BY ALL""")


def observation_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that a later release changed, with the old and new value."""
    rel = release_values(read_table(spark, source_dir, "indicator_sheets"))
    changed = rel.where(F.col("prev_load_date").isNotNull() & (F.col("value") != F.col("prev_value")))
    return changed.select("CountryCode", "IndicatorCode", "Year", "load_date", "prev_load_date",
                          F.col("prev_value").alias("old_value"), F.col("value").alias("new_value"),
                          percent_change(F.col("value"), F.col("prev_value")).alias("change_pct"))


OBSERVATION_REVISIONS_SQL = with_ctes(SHEET_CTES_SQL, _RELEASE_VALUES_SQL, query="""
SELECT CountryCode, IndicatorCode, Year, load_date, prev_load_date, prev_value AS old_value, value AS new_value,
       CASE WHEN prev_value <> 0 THEN CAST(value - prev_value AS DOUBLE) / CAST(prev_value AS DOUBLE) * 100 END
           AS change_pct
FROM compared WHERE prev_load_date IS NOT NULL AND value <> prev_value""")


def approx_series_count(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct areas reporting each indicator, per release.

    HyperLogLog++ sketches are merged across tasks, so the estimate costs a fixed
    amount of memory per group whatever its size.
    """
    obs = sheet_source.observations(read_table(spark, source_dir, "indicator_sheets"))
    return obs.groupBy("IndicatorCode", "load_date").agg(
        F.approx_count_distinct("CountryCode", rsd).alias("areas_approx"))


# ---------------------------------------------------------------- series quality

def series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing years inside each observed series, with the neighbouring years."""
    return gaps(load_current(spark, source_dir), SERIES, "Year").select(
        *SERIES, "Year", "prev_year", "next_year")


SERIES_GAPS_SQL = with_ctes(SHEET_CTES_SQL, query="""
, n AS (SELECT CountryCode, IndicatorCode, Year,
               lead(Year) OVER (PARTITION BY CountryCode, IndicatorCode ORDER BY Year) AS nxt
        FROM current_observations)
SELECT CountryCode, IndicatorCode, CAST(g.y AS INTEGER) AS Year, n.Year AS prev_year, nxt AS next_year
FROM n, LATERAL (SELECT unnest(range(n.Year + 1, n.nxt)) AS y) g
WHERE nxt > n.Year + 1""")


def orphan_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas with current observations but no current entity."""
    ids = current_entities(read_table(spark, source_dir, "entity_pages")).select(F.col("id").alias("country_code"))
    lines = read_table(spark, source_dir, "indicator_sheets").join(ids, "country_code", "left_anti")
    orphans = current_observations(lines, near=["CountryCode"])
    return orphans.groupBy("CountryCode").agg(
        F.min("CountryName").alias("CountryName"),
        F.count_distinct("IndicatorCode").alias("indicators"),
        F.count(F.lit(1)).alias("observations"))


ORPHAN_OBSERVATIONS_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
SELECT CountryCode, min(CountryName) AS CountryName, count(DISTINCT IndicatorCode) AS indicators,
       count(*) AS observations
FROM current_observations c
WHERE NOT EXISTS (SELECT 1 FROM current_entities e WHERE e.id = c.CountryCode)
GROUP BY CountryCode""")


def name_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas whose feed name differs from the sheet name of their latest panel year."""
    from panelyze.operators.current import panel
    rows = panel(read_table(spark, source_dir, "indicator_sheets"))
    sheet_names = rows.groupBy("CountryCode").agg(F.max_by("CountryName", "Year").alias("sheet_name"))
    entities = current_entities(read_table(spark, source_dir, "entity_pages")).select("id", "name")
    joined = entities.join(sheet_names, entities["id"] == sheet_names["CountryCode"], "inner")
    differ = joined.where(~F.col("name").eqNullSafe(F.col("sheet_name")))
    from panelyze.functions.cells import strip_white
    return differ.select("id", F.col("name").alias("feed_name"), "sheet_name",
                         strip_white("name").eqNullSafe(strip_white("sheet_name")).alias("spaces_only"))


NAME_MISMATCHES_SQL = with_ctes(FEED_CTES_SQL, SHEET_CTES_SQL, query="""
, s AS (SELECT CountryCode, arg_max_null(CountryName, Year) AS sheet_name FROM panel GROUP BY CountryCode)
SELECT e.id, e.name AS feed_name, s.sheet_name,
       regexp_replace(e.name, '^\\s+|\\s+$', '', 'g') IS NOT DISTINCT FROM
       regexp_replace(s.sheet_name, '^\\s+|\\s+$', '', 'g') AS spaces_only
FROM current_entities e JOIN s ON s.CountryCode = e.id
WHERE e.name IS DISTINCT FROM s.sheet_name""")


# ---------------------------------------------------------------- sheet files

def sheet_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: header and preamble checks before its lines are unpivoted."""
    return sheet_source.header_check(read_table(spark, source_dir, "indicator_sheets"))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet files that landed more than once in the same release."""
    return sheet_source.redelivered_files(read_table(spark, source_dir, "indicator_sheets"))


REDELIVERED_FILES_SQL = """
WITH per_line AS (SELECT source_file, load_date, line_no, count(*) AS n FROM indicator_sheets GROUP BY ALL)
SELECT source_file, load_date, max(n) AS copies, count(*) AS lines FROM per_line GROUP BY ALL HAVING max(n) > 1"""


def unparsable_cells(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sheet cells that hold text but no number. Each run stores them anew, as the next
    version of a table of their own."""
    from panelyze import sinks
    from panelyze.plans.loads import _store
    cells = sheet_source.unparsable_cells(read_table(spark, source_dir, "indicator_sheets"))
    table = sinks.VersionedTable(spark, f"{_store(spark, source_dir, store_dir)}/unparsable_cells")
    table.write(cells, (table.latest_version() or 0) + 1)
    return table.read(schema=cells.schema)


UNPARSABLE_CELLS_SQL = """
WITH cells AS (
    UNPIVOT (SELECT * FROM indicator_sheets
             WHERE indicator_code IS NOT NULL AND indicator_code <> 'Indicator Code')
    ON COLUMNS('^y[0-9]{4}$') INTO NAME year_col VALUE raw)
SELECT source_file, load_date, line_no, country_code AS CountryCode, indicator_code AS IndicatorCode,
       CAST(substr(year_col, 2) AS INTEGER) AS Year, raw
FROM cells WHERE raw IS NOT NULL AND NOT regexp_full_match(trim(raw), '-?[0-9]+(\\.[0-9]+)?')"""


def unknown_indicator_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator codes of sheet data lines that the catalog does not describe."""
    return sheet_source.unknown_indicator_codes(read_table(spark, source_dir, "indicator_sheets"),
                                                read_table(spark, source_dir, "indicator_catalog"))


UNKNOWN_INDICATOR_CODES_SQL = """
SELECT indicator_code AS IndicatorCode, count(*) AS lines, count(DISTINCT (source_file, load_date)) AS files
FROM indicator_sheets s
WHERE indicator_code IS NOT NULL AND indicator_code <> 'Indicator Code'
  AND NOT EXISTS (SELECT 1 FROM indicator_catalog c WHERE c.INDICATOR_CODE = s.indicator_code)
GROUP BY indicator_code"""


# Header labels of the sheet tables' year columns, 1960 to 2024.
_HEADER_YEARS_OK_SQL = " AND ".join(f"y{year} = '{year}'" for year in range(1960, 2025))

SHEET_HEADER_CHECK_SQL = f"""
WITH marked AS (
    SELECT *, indicator_code = 'Indicator Code' AS is_header,
           indicator_code IS NOT NULL AND indicator_code <> 'Indicator Code' AS is_data,
           coalesce(country_name = 'Country Name' AND country_code = 'Country Code'
                    AND indicator_name = 'Indicator Name' AND {_HEADER_YEARS_OK_SQL}, false) AS labels_ok
    FROM indicator_sheets)
SELECT source_file, load_date,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_header) > 0 AND coalesce(bool_and(labels_ok) FILTER (WHERE is_header), false)
           AS header_ok,
       count(*) FILTER (WHERE indicator_code IS NULL) AS preamble_lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       min(line_no) FILTER (WHERE is_data) AS first_data_line
FROM marked GROUP BY ALL"""


def entity_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested profile per current entity: region, income tier, latest note and the
    latest value of every indicator, by code. The list is as long as there are indicators
    at most, and empty for an entity without observations."""
    latest = load_current(spark, source_dir).groupBy(*SERIES).agg(F.max("Year").alias("Year"), F.max_by("Value", "Year").alias("Value"))
    catalog = read_table(spark, source_dir, "indicator_catalog").select(
        F.col("INDICATOR_CODE").alias("IndicatorCode"), F.col("INDICATOR_NAME").alias("IndicatorName"))
    named = latest.join(catalog, "IndicatorCode", "left")
    lists = named.groupBy(F.col("CountryCode").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("IndicatorCode", "IndicatorName", "Year", "Value"))).alias("_found"))
    notes = area_notes_current(spark, source_dir).select(F.col("CountryCode").alias("id"), "SpecialNotes")
    entities = current_entities(read_table(spark, source_dir, "entity_pages"))
    joined = entities.join(notes, "id", "left").join(lists, "id", "left")
    return joined.select("id", "name", F.col("regionvalue").alias("Region"), F.col("incomeLevelvalue").alias("IncomeLevel"), "SpecialNotes",
                         F.coalesce("_found", F.array().cast(lists.schema["_found"].dataType)).alias("indicators"))
