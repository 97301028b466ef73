"""Access to the source tables kept as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelyze.session import table_path

SOURCE_TABLES = ["entity_pages", "indicator_sheets", "area_notes",
                 "indicator_catalog", "indicator_archives"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(source_dir, name))
