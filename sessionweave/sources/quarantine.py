"""The quarantine table: delivered rows that failed a check, in folders by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionweave.schema import QUARANTINE_SCHEMA
from sessionweave.sources import files
from sessionweave.sources.sessions_table import visible_files


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """All quarantined rows but those of withdrawn runs; a table never written is empty."""
    folders = [d.rstrip("/").rsplit("/", 1)[-1] for d in files.list_dirs(spark, path)]
    present = visible_files(spark, path, [f for f in folders if f.startswith("arrival_date=")])
    if not present:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    rows = spark.read.schema(QUARANTINE_SCHEMA).option("basePath", path).parquet(*present)
    return rows.select(*QUARANTINE_SCHEMA.names)
