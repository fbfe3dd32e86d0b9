"""Streaming sources: tables landed as files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope import schema as S


def read_table_stream(spark: SparkSession, folder: str, schema, pattern: str = "*",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files of a folder as a stream; ``pattern`` selects file names.

    ``folder`` may itself be a pattern: ``/data/lines.parquet*`` reads a table
    that is one file as well as one that is a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_line_stream(spark: SparkSession, folder: str, pattern: str = "*", **kw) -> DataFrame:
    """Snapshot log lines (``file_path, line_no, arrived_at, value``) landed as parquet."""
    return read_table_stream(spark, folder, S.SNAPSHOT_LINE, pattern, **kw)


def read_session_stream(spark: SparkSession, folder: str, pattern: str = "*", **kw) -> DataFrame:
    return read_table_stream(spark, folder, S.RAW_SESSION, pattern, **kw)


def read_load_stream(spark: SparkSession, folder: str, pattern: str = "*", **kw) -> DataFrame:
    return read_table_stream(spark, folder, S.LOAD_LINE, pattern, **kw)
