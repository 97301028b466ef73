"""Wide indicator sheets: line classification, header checks and the unpivot.

A sheet row is one line of a wide file: four key cells, then one text cell per
year column ``yNNNN``. Preamble rows have a null indicator code and the header
line holds the labels themselves. Unpivoting turns each data line into one row
per year cell that holds a number; it is a narrow Expand inside whole-stage code
generation, and filters on the key columns are applied before it so they reach
the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyze.functions.cells import cell_value, is_unparsable
from panelyze.schemas import OBSERVATION_COLUMNS, SHEET_KEYS, SHEET_LABELS

HEADER_CODE = "Indicator Code"
_YEAR_COLUMN = re.compile(r"^y(\d{4})$")


def year_columns(sheets: DataFrame, years: Container[int] | None = None) -> list[str]:
    """The year cell columns of a sheet table, in schema order; only those of ``years`` if given."""
    return [c for c in sheets.columns if _YEAR_COLUMN.match(c) and (years is None or int(c[1:]) in years)]


def is_data_line() -> Column:
    code = F.col("indicator_code")
    return code.isNotNull() & (code != HEADER_CODE)


def data_lines(sheets: DataFrame, indicators: list[str] | None = None) -> DataFrame:
    """Lines that carry data: a non-null indicator code that is not the header label.
    ``indicators`` restricts to some codes; the filter is pushed to the scan."""
    lines = sheets.where(is_data_line())
    if indicators is not None:
        lines = lines.where(F.col("indicator_code").isin(list(indicators)))
    return lines


def _long_cells(lines: DataFrame, keep: list[str], years: Container[int] | None = None) -> DataFrame:
    columns = year_columns(lines, years)
    if not columns:  # none of these years has a column
        lines, columns = lines.where(F.lit(False)), year_columns(lines)[:1]
    long = lines.select(*keep, *columns).unpivot(keep, columns, "_year_col", "raw")
    return long.withColumn("Year", F.substring("_year_col", 2, 4).cast("int")).drop("_year_col")


def observations(sheets: DataFrame, indicators: list[str] | None = None,
                 years: Container[int] | None = None) -> DataFrame:
    """Long observations: one row per data line and year cell holding a value.
    ``years`` restricts to some years, so that the scan reads only their columns.

    Files landed twice give their rows twice. Columns: CountryName, CountryCode,
    IndicatorName, IndicatorCode, Year, Value, load_date, source_file, line_no.
    """
    keep = SHEET_KEYS + ["load_date", "source_file", "line_no"]
    long = _long_cells(data_lines(sheets, indicators), keep, years)
    return (long
            .withColumn("Value", cell_value("raw"))
            .where(F.col("Value").isNotNull())
            .select(F.col("country_name").alias("CountryName"),
                    F.col("country_code").alias("CountryCode"),
                    F.col("indicator_name").alias("IndicatorName"),
                    F.col("indicator_code").alias("IndicatorCode"),
                    "Year", "Value", "load_date", "source_file", "line_no")
            .select(*OBSERVATION_COLUMNS))


def best_cells(lines: DataFrame, keys: list[str], best: Callable[[Column], Column], years: Container[int] | None = None,
               near: list[str] | None = None, deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per ``keys`` and year that has a value, with the fields of the struct that
    ``best`` aggregates from the year's values.

    Lines are gathered by ``near``, by default all ``keys``, or sent to tasks by ``deal``, as they
    are, and unpivoted afterwards: a line takes a fraction of what its cells would, each with its own keys.
    """
    columns = year_columns(lines, years)
    if not columns:  # none of these years has a column
        lines, columns = lines.where(F.lit(False)), year_columns(lines)[:1]
    others = [c for c in lines.columns if not _YEAR_COLUMN.match(c)]
    whole = lines.select(*others, *columns)
    gathered = deal(whole) if deal else whole.repartition(*(near or keys))
    numbers = gathered.select(*others, *[cell_value(c).alias(c) for c in columns])
    chosen = numbers.groupBy(*keys).agg(*[best(F.col(c)).alias(c) for c in columns])
    cells = F.array(*[F.struct(F.lit(int(c[1:])).alias("Year"), F.col(c).alias("best")) for c in columns])
    return (chosen.select(*keys, F.explode(cells).alias("_cell")).where(F.col("_cell.best").isNotNull())
            .select(*keys, "_cell.Year", "_cell.best.*"))


def unparsable_cells(sheets: DataFrame) -> DataFrame:
    """Data-line cells that hold text but no number, kept exactly as stored."""
    keep = ["source_file", "load_date", "line_no", "country_code", "indicator_code"]
    long = _long_cells(data_lines(sheets), keep)
    return (long.where(is_unparsable("raw"))
            .select("source_file", "load_date", "line_no",
                    F.col("country_code").alias("CountryCode"),
                    F.col("indicator_code").alias("IndicatorCode"),
                    "Year", "raw"))


def header_check(sheets: DataFrame) -> DataFrame:
    """Per landed file: header and preamble line counts, whether every header line
    holds the expected labels, the number of data lines and the first data line."""
    years = year_columns(sheets)
    is_header = F.col("indicator_code") == HEADER_CODE
    labels_ok = F.lit(True)
    for column, label in zip(SHEET_KEYS, SHEET_LABELS):
        labels_ok = labels_ok & F.coalesce(F.col(column) == label, F.lit(False))
    for column in years:
        labels_ok = labels_ok & F.coalesce(F.col(column) == column[1:], F.lit(False))
    data = is_data_line()
    summary = sheets.groupBy("source_file", "load_date").agg(
        F.count_if(is_header).alias("header_lines"),
        F.coalesce(F.bool_and(F.when(is_header, labels_ok)), F.lit(False)).alias("_labels_ok"),
        F.count_if(F.col("indicator_code").isNull()).alias("preamble_lines"),
        F.count_if(data).alias("data_lines"),
        F.min(F.when(data, F.col("line_no"))).alias("first_data_line"),
    )
    return summary.select(
        "source_file", "load_date", "header_lines",
        ((F.col("header_lines") > 0) & F.col("_labels_ok")).alias("header_ok"),
        "preamble_lines", "data_lines", F.col("first_data_line").cast("int").alias("first_data_line"))


def redelivered_files(sheets: DataFrame) -> DataFrame:
    """Files that landed more than once in one release: ``copies`` is the largest
    number of rows sharing a line number, ``lines`` the distinct line numbers."""
    per_line = sheets.groupBy("source_file", "load_date", "line_no").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("source_file", "load_date").agg(
        F.max("n").alias("copies"), F.count(F.lit(1)).alias("lines"))
    return per_file.where(F.col("copies") > 1)


def unknown_indicator_codes(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indicator codes of data lines that the catalog does not describe."""
    lines = data_lines(sheets).select("indicator_code", "source_file", "load_date")
    known = catalog.select(F.col("INDICATOR_CODE").alias("indicator_code"))
    unknown = lines.join(known, "indicator_code", "left_anti")
    return unknown.groupBy(F.col("indicator_code").alias("IndicatorCode")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file", "load_date").alias("files"))
