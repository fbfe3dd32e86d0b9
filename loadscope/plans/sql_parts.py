"""Pieces shared by the reference SQL written beside the jobs.

The reference SQL states each job's result in plain SQL over the same tables,
registered as views under their names; tests run it in DuckDB and compare.
Times are returned as UTC wall-clock timestamps without a zone.
"""


def utc(col: str) -> str:
    """A zone-less UTC timestamp from a zoned one."""
    return f"timezone('UTC', {col})"


def bucket(col: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``col``, zone-less UTC."""
    step = seconds * 1_000_000
    return f"make_timestamp((epoch_us({col}) // {step}) * {step})"


def display_round(col: str, decimals: str) -> str:
    """``col`` rounded half away from zero to ``decimals`` places (a column)."""
    branches = " ".join(
        f"WHEN {decimals} = {d} THEN CAST(round(CAST({col} AS DECIMAL(38,10)), {d}) AS DOUBLE)" for d in range(10)
    )
    return f"CAST(CASE {branches} END AS DOUBLE)"


def severity(col: str, warning: str, critical: str) -> str:
    return (
        f"CASE WHEN {col} > {critical} THEN 'critical' WHEN {col} > {warning} THEN 'warning' "
        f"WHEN {col} IS NOT NULL THEN 'ok' END"
    )


# Distinct snapshots with the header columns.
DISTINCT_HEADER = (
    "SELECT DISTINCT source, hostname, timestamp, load_avg_1m, active_query_count FROM snapshots"
)

# One row per session of each distinct snapshot, with its 0-based position.
SESSIONS = """
SELECT source, hostname, timestamp, load_avg_1m, active_query_count,
       CAST(generate_subscripts(queries, 1) - 1 AS INTEGER) AS position,
       unnest(queries) AS q
FROM (SELECT DISTINCT * FROM snapshots)
"""


def facet_ranking(field: str, order: str, where: str = "TRUE", k: int = 10, out_order: str = "snapshot_count, session_count") -> str:
    """Top-k values of a session field per source, counted over distinct snapshots."""
    return f"""
WITH e AS ({SESSIONS}),
per AS (
  SELECT source, hostname, timestamp, q.{field} AS v, count(*) AS n
  FROM e WHERE q.{field} IS NOT NULL AND ({where})
  GROUP BY ALL
),
c AS (SELECT source, v, count(*) AS snapshot_count, CAST(sum(n) AS BIGINT) AS session_count FROM per GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY {order}) AS rank FROM c)
SELECT source, CAST(rank AS INTEGER) AS rank, v AS {field}, {out_order}
FROM r WHERE rank <= {k}
"""
