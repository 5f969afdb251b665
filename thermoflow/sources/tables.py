"""Read the landed tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` read with the schema of ``schemas.TABLES[name]``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


# Files per micro-batch by default, so that a backlog is read in bounded pieces.
DEFAULT_MAX_FILES_PER_TRIGGER = 64


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every parquet file under ``folder`` whose name matches
    ``<name>*.parquet``, and the part files of every folder of such a name, become input, oldest
    first, at most ``max_files_per_trigger`` files per micro-batch."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
