"""Reading the landed tables of a data folder.

A data folder holds one parquet table per name, such as ``snapshots`` or
``session_samples``.  Readers pass the explicit schema, so a table written
with a different layout fails loudly instead of being reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope import schema as S

TABLE_SCHEMAS = {
    "snapshots": S.SNAPSHOT,
    "session_samples": S.RAW_SESSION,
    "load_samples": S.LOAD_LINE,
    "snapshot_lines": S.SNAPSHOT_LINE,
    "severity_rules": S.SEVERITY_RULE,
    "incident_windows": S.INCIDENT_REQUEST,
    "log_sources": S.LOG_SOURCE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``data_dir``, with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
