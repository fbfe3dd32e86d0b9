"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside the JVM with whole-stage code generation and never calls back
into Python.
"""

from loadscope.functions.display import display_value, severity
from loadscope.functions.loadavg import parse_loadavg
from loadscope.functions.shapes import query_shape
from loadscope.functions.time import (
    elapsed_seconds,
    epoch_floor,
    parse_utc_minute,
    seconds_between,
    truncate_to_millis,
    utc_date,
    utc_hour_of_day,
)

__all__ = [
    "display_value",
    "elapsed_seconds",
    "epoch_floor",
    "parse_loadavg",
    "parse_utc_minute",
    "query_shape",
    "seconds_between",
    "severity",
    "truncate_to_millis",
    "utc_date",
    "utc_hour_of_day",
]
