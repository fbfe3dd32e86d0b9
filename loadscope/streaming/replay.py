"""Replaying stored rows as a stream, in the order in which they arrived."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadscope.streaming.sources import read_table_stream

#: A replay lands the rows in this many steps.
STEPS = 12


def replay(rows: DataFrame, folder: str, start: Callable[[DataFrame], StreamingQuery], arrival: str = "arrived_at", steps: int = STEPS) -> None:
    """Land ``rows`` in ``folder`` by arrival time, step by step, while the stream that ``start`` begins follows them.

    Each step holds about as many rows and is processed before the next one
    lands, so watermarks move as they do live, and rows that arrived too late
    for their window meet a closed one.
    """
    shares = F.array(*(F.lit(i / steps) for i in range(1, steps)))
    cuts = rows.agg(F.percentile_approx(F.unix_micros(arrival), shares, F.lit(10_000))).first()[0] or []
    times = [F.timestamp_micros(F.lit(cut)) for cut in sorted(set(cuts))]
    query = None
    try:
        for step, (begin, end) in enumerate(pairwise([None, *times, None])):
            after = F.lit(True) if begin is None else F.col(arrival) >= begin
            before = F.lit(True) if end is None else F.col(arrival) < end
            unknown = F.col(arrival).isNull() if begin is None else F.lit(False)
            rows.where((after & before) | unknown).write.parquet(f"{folder}/step={step}")
            query = query or start(read_table_stream(rows.sparkSession, f"{folder}/step=*", rows.schema))
            query.processAllAvailable()
    finally:
        if query:
            query.stop()
