"""The current entity dimension and current observations.

*Current entity*: per ``id``, the record from the valid page fetched last (ties:
larger page id, then the later position in the page).

*Current observation*: per (area, indicator, year), the value of the latest
release; when one release disagrees with itself, the largest value, then the
smallest area name.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.operators.latest import latest_per_key, merge_latest
from panelyze.schemas import OUTPUT_INDICATOR, RECORD_COLUMNS
from panelyze.sinks import BucketedTable
from panelyze.sources.feed import feed_records
from panelyze.sources.sheets import best_cells, data_lines, year_columns


@dataclass(frozen=True)
class StoredTables:
    """Current entities and the panel as tables at hand. Questions about them take this in
    place of the source folder and then parse no raw deliveries."""

    entities: DataFrame
    panel: DataFrame


ENTITY_KEY = ["id"]
SERIES_KEY = ["CountryCode", "IndicatorCode"]
OBSERVATION_KEY = [*SERIES_KEY, "Year"]


def entity_order() -> list:
    return [F.col("fetched_at"), F.col("page_id"), F.col("position")]


def current_entities_from_records(records: DataFrame, with_source: bool = False) -> DataFrame:
    """Collapse flattened feed records to one current row per id."""
    payload = [c for c in RECORD_COLUMNS if c != "id"] + ["fetched_at", "page_id"]
    latest = latest_per_key(records, ENTITY_KEY, entity_order(), payload)
    columns = RECORD_COLUMNS + (["fetched_at", "page_id"] if with_source else [])
    return latest.select(*columns)


def current_entities(pages: DataFrame, with_source: bool = False) -> DataFrame:
    """Current entities of a page table: 18 record columns (plus the supplying
    page's ``fetched_at`` and ``page_id`` when ``with_source``)."""
    records = feed_records(pages, keep=("page_id", "fetched_at"))
    return current_entities_from_records(records, with_source)


def merge_entity_rows(dimension: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert current-entity rows (with source columns) into a dimension.

    A row replaces the stored one only when its page is later by fetched_at,
    then page_id. Entities absent from the incoming rows stay.
    """
    order = [F.col("fetched_at"), F.col("page_id")]
    columns = incoming.columns
    return merge_latest(dimension.select(*columns), incoming, ENTITY_KEY, order).select(*columns)



def observation_order() -> list:
    """Ascending order whose smallest element is the winning observation: the
    latest release, then the largest value, then the smallest name (a null name
    after any text)."""
    return [-F.unix_date(F.col("load_date")), -F.col("Value"),
            F.col("CountryName").isNull(), F.col("CountryName")]


def current_observations_from(obs: DataFrame, payload: list[str] | None = None, table: BucketedTable | None = None) -> DataFrame:
    """Collapse long observations to one current row per (area, indicator, year).

    Rows are gathered by series, not by year too: those of a series follow one another in
    the stored tables and pack well when they are sent together. Rows that go to ``table`` are
    gathered by its parts, which they then name too.
    """
    payload = payload or ["Value", "load_date", "CountryName"]
    rows, keys = gather_series(obs.select(*OBSERVATION_KEY, *dict.fromkeys([*payload, "Value", "load_date", "CountryName"])), table)
    return latest_per_key(rows, keys, observation_order(), payload, smallest=True)


def gather_series(rows: DataFrame, table: BucketedTable | None = None) -> tuple[DataFrame, list[str]]:
    """The rows with each series in one task, and the columns to group observations by."""
    if table is None:
        return rows.repartition(*SERIES_KEY), OBSERVATION_KEY
    return table.deal(table.part_of(rows)), [table.PART, *OBSERVATION_KEY]


def current_observations(sheets: DataFrame, indicators: list[str] | None = None, years: Container[int] | None = None,
                         named: bool = True, near: list[str] | None = None, table: BucketedTable | None = None) -> DataFrame:
    """Current observations: CountryCode, IndicatorCode, Year, Value, and, if ``named``,
    load_date and CountryName, which make them dearer.

    All rows of a series are in one partition, or all with equal ``near`` columns, so
    grouping by these sends no row again. Rows that go to ``table`` are gathered by its parts,
    which they then name too.
    """
    lines = data_lines(sheets, indicators).select(
        F.col("country_code").alias("CountryCode"), F.col("indicator_code").alias("IndicatorCode"), "load_date",
        *([F.col("country_name").alias("CountryName")] if named else []), *year_columns(sheets))
    if not named:
        latest = best_cells(lines, SERIES_KEY, lambda value: F.max(F.when(value.isNotNull(), F.struct("load_date", value.alias("Value")))), years, near)
        return latest.select(*OBSERVATION_KEY, F.when(F.col("load_date").isNotNull(), F.col("Value")).alias("Value"))
    part = [table.PART] if table else []
    first = best_cells(table.part_of(lines) if table else lines, [*part, *SERIES_KEY], lambda value: F.min(F.when(value.isNotNull(), F.struct(
        (-F.unix_date("load_date")).alias("_day"), (-value).alias("_value"), F.col("CountryName").isNull().alias("_unnamed"), "CountryName"))), years, near, table.deal if table else None)
    return first.select(*part, *OBSERVATION_KEY, (-F.col("_value")).alias("Value"), F.date_from_unix_date(-F.col("_day")).alias("load_date"), "CountryName")


def panel(sheets: DataFrame, years: Container[int] | None = None, named: bool = True) -> DataFrame:
    """Current observations of economic output, one per (area, year)."""
    return current_observations(sheets, [OUTPUT_INDICATOR], years, named)
