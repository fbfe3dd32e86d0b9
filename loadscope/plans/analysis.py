"""Analyses of the snapshot log: rankings, breakdowns, profiles and diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.operators import culprits, diagnose, metrics, rankings, shape_changes
from loadscope.plans.sql_parts import DISTINCT_HEADER, SESSIONS, bucket, facet_ranking, severity, utc
from loadscope.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def top_users(spark, data_dir):
    """The ten database users seen in the most snapshots, per source."""
    return rankings.top_users(_snapshots(spark, data_dir))


def top_client_addresses(spark, data_dir):
    """The ten client addresses with the most sessions, per source."""
    return rankings.top_client_addresses(_snapshots(spark, data_dir))


def top_applications_in_bursts(spark, data_dir):
    """Applications running while load was above 30."""
    return rankings.top_applications_in_bursts(_snapshots(spark, data_dir))


def lock_waits_in_bursts(spark, data_dir):
    """Applications waiting on locks while load was above 30."""
    return rankings.lock_waits_in_bursts(_snapshots(spark, data_dir))


def top_long_queries(spark, data_dir):
    """Query texts most often seen running longer than 60 seconds."""
    return rankings.top_long_queries(_snapshots(spark, data_dir))


def longest_transactions(spark, data_dir):
    """Sessions with the oldest open transactions, per source."""
    return rankings.longest_transactions(_snapshots(spark, data_dir))


def query_shapes_in_bursts(spark, data_dir):
    """Query shapes with the most sessions while load was above 30."""
    return rankings.query_shapes_in_bursts(_snapshots(spark, data_dir))


def daily_query_shape_changes(spark, data_dir):
    """How much each query shape grew or shrank since the source's previous captured day."""
    return shape_changes.daily_query_shape_changes(read_table(spark, data_dir, "snapshots"))


def application_concurrency_peaks(spark, data_dir):
    """Most sessions each application held in one snapshot, and when."""
    return rankings.application_concurrency_peaks(_snapshots(spark, data_dir))


def application_wait_matrix(spark, data_dir):
    """Sessions by application and wait type, per source."""
    return rankings.application_wait_matrix(_snapshots(spark, data_dir))


def wait_event_breakdown(spark, data_dir):
    """Sessions and snapshots per wait type and wait event pair."""
    return rankings.wait_event_breakdown(_snapshots(spark, data_dir))


def application_name_variants(spark, data_dir):
    """Application names that differ only in case or surrounding white space."""
    return rankings.application_name_variants(_snapshots(spark, data_dir))


def wait_event_timeline(spark, data_dir):
    """Snapshots and sessions per wait type and one-minute bucket."""
    return diagnose.wait_event_timeline(_snapshots(spark, data_dir))


def application_burst_lift(spark, data_dir):
    """How much more each application runs while load is above 30 than otherwise, per source."""
    return diagnose.application_burst_lift(_snapshots(spark, data_dir))


def wait_type_burst_lift(spark, data_dir):
    """How much more sessions wait on each wait type while load is above 30 than otherwise, per source."""
    return diagnose.wait_type_burst_lift(_snapshots(spark, data_dir))


def application_load_correlation(spark, data_dir):
    """How strongly load rises with each application's concurrent sessions."""
    return diagnose.application_load_correlation(_snapshots(spark, data_dir))


def load_vs_sessions_correlation(spark, data_dir):
    """How strongly load follows the session count, per source."""
    return metrics.load_vs_sessions_correlation(_snapshots(spark, data_dir))


def hourly_load_profile(spark, data_dir):
    """Typical and peak load and sessions per UTC hour of day."""
    return metrics.hourly_load_profile(_snapshots(spark, data_dir))


def fleet_load_overview(spark, data_dir):
    """One summary row per source across the fleet."""
    return metrics.fleet_load_overview(_snapshots(spark, data_dir))


def snapshot_severity(spark, data_dir):
    """Severity of every snapshot's load and session count."""
    return metrics.snapshot_severity(_snapshots(spark, data_dir), read_table(spark, data_dir, "severity_rules"))


def latest_snapshot(spark, data_dir):
    """The most recent snapshot per source: the collector's status check."""
    return diagnose.latest_snapshot(_snapshots(spark, data_dir))


def peak_snapshot(spark, data_dir):
    """The snapshot of peak load per source."""
    return diagnose.peak_snapshot(_snapshots(spark, data_dir))


def burst_attribution(spark, data_dir):
    """The load peak per source with the application and wait type around it."""
    return diagnose.burst_attribution(_snapshots(spark, data_dir))


def burst_culprits(spark, data_dir):
    """For every load burst, the application that grew most, with its main wait type and query shape."""
    return culprits.burst_culprits(_snapshots(spark, data_dir))


def burst_episodes(spark, data_dir):
    """Runs of consecutive high-load snapshots per host."""
    return diagnose.burst_episodes(_snapshots(spark, data_dir))


def load_anomalies(spark, data_dir):
    """Snapshots far above their host's preceding hour."""
    return diagnose.load_anomalies(_snapshots(spark, data_dir))


def capture_gaps(spark, data_dir):
    """Gaps in each host's 5-second capture cadence."""
    return diagnose.capture_gaps(_snapshots(spark, data_dir))


def capture_coverage_daily(spark, data_dir):
    """How complete each host's capture was on each UTC day."""
    return diagnose.capture_coverage_daily(_snapshots(spark, data_dir))


def duplicate_snapshot_report(spark, data_dir):
    """Snapshots stored more than once, with their number of copies."""
    return metrics.duplicate_snapshot_report(_snapshots(spark, data_dir))


def snapshot_count_consistency(spark, data_dir):
    """Snapshots whose stored count differs from their array length."""
    return metrics.snapshot_count_consistency(_snapshots(spark, data_dir))


# Reference SQL for the analyses, over the tables as views.


USERS_BY_SNAPSHOTS_SQL = facet_ranking("usename", "snapshot_count DESC, session_count DESC, v ASC")

CLIENT_ADDRESSES_BY_SESSIONS_SQL = facet_ranking(
    "client_addr", "session_count DESC, snapshot_count DESC, v ASC", out_order="session_count, snapshot_count")

APPLICATIONS_IN_BURSTS_SQL = facet_ranking(
    "application_name", "snapshot_count DESC, session_count DESC, v ASC", where="load_avg_1m > 30")

LOCK_WAITERS_IN_BURSTS_SQL = f"""
WITH e AS ({SESSIONS}),
per AS (
  SELECT source, hostname, timestamp, q.application_name AS application_name, count(*) AS n FROM e
  WHERE load_avg_1m > 30 AND q.wait_event_type = 'Lock' AND q.application_name IS NOT NULL GROUP BY ALL
),
c AS (SELECT source, application_name, CAST(sum(n) AS BIGINT) AS session_count, count(*) AS snapshot_count FROM per GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source
        ORDER BY session_count DESC, snapshot_count DESC, application_name ASC) AS rank FROM c)
SELECT source, CAST(rank AS INTEGER) AS rank, application_name, session_count, snapshot_count FROM r WHERE rank <= 10
"""

LONG_QUERY_TEXTS_SQL = f"""
WITH e AS ({SESSIONS}),
l AS (SELECT source, hostname, timestamp, q.query_preview AS query_preview, q.query_duration_sec AS d FROM e
      WHERE q.query_duration_sec > 60 AND q.query_preview IS NOT NULL),
c AS (SELECT source, query_preview, count(DISTINCT (hostname, timestamp)) AS snapshot_count, max(d) AS max_duration_sec
      FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source
        ORDER BY snapshot_count DESC, max_duration_sec DESC, query_preview ASC) AS rank FROM c)
SELECT source, CAST(rank AS INTEGER) AS rank, query_preview, snapshot_count, max_duration_sec FROM r WHERE rank <= 10
"""

OLDEST_TRANSACTIONS_SQL = f"""
WITH e AS ({SESSIONS}),
r AS (SELECT source, hostname, timestamp, q.pid AS pid, q.application_name AS application_name, q.state AS state,
             q.transaction_duration_sec AS transaction_duration_sec,
             row_number() OVER (PARTITION BY source ORDER BY q.transaction_duration_sec DESC, timestamp ASC,
                                hostname ASC, q.pid ASC, position ASC) AS rank
      FROM e WHERE q.transaction_duration_sec IS NOT NULL)
SELECT source, CAST(rank AS INTEGER) AS rank, hostname, {utc('timestamp')} AS timestamp, pid, application_name, state,
       transaction_duration_sec
FROM r WHERE rank <= 10
"""

APPLICATION_PEAKS_SQL = f"""
WITH e AS ({SESSIONS}),
per AS (SELECT source, hostname, timestamp, load_avg_1m, q.application_name AS application_name, count(*) AS n
        FROM e WHERE q.application_name IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, application_name ORDER BY n DESC, timestamp ASC, hostname ASC) AS rn,
                  count(*) OVER (PARTITION BY source, application_name) AS snapshots_seen,
                  avg(n) OVER (PARTITION BY source, application_name) AS avg_sessions_when_seen
           FROM per)
SELECT source, application_name, n AS peak_sessions, {utc('timestamp')} AS first_peak_at, load_avg_1m AS peak_load_avg_1m,
       snapshots_seen, avg_sessions_when_seen
FROM ranked WHERE rn = 1
"""

APPLICATION_BY_WAIT_TYPE_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, q.application_name AS application_name, q.wait_event_type AS wait_event_type, count(*) AS session_count
FROM e GROUP BY ALL
"""

WAIT_PAIRS_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, q.wait_event_type AS wait_event_type, q.wait_event AS wait_event, count(*) AS session_count,
       count(DISTINCT (hostname, timestamp)) AS snapshot_count
FROM e GROUP BY ALL
"""

NAME_VARIANTS_SQL = f"""
WITH e AS ({SESSIONS}),
n AS (SELECT q.application_name AS name, count(*) AS c FROM e WHERE q.application_name IS NOT NULL GROUP BY ALL)
SELECT lower(regexp_replace(name, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) AS normalized,
       list_sort(list(name)) AS variants, CAST(sum(c) AS BIGINT) AS session_count
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

WAIT_TYPES_BY_MINUTE_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, {bucket('timestamp', 60)} AS bucket_start, q.wait_event_type AS wait_event_type,
       count(DISTINCT (hostname, timestamp)) AS snapshot_count, count(*) AS session_count
FROM e GROUP BY ALL
"""

def _burst_lift_sql(field: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT source, hostname, timestamp, load_avg_1m, queries FROM snapshots),
l AS (SELECT source, load_avg_1m > 30 AS in_burst, queries FROM s WHERE load_avg_1m IS NOT NULL),
t AS (SELECT source, count(*) FILTER (WHERE in_burst) AS burst_snapshots,
             count(*) FILTER (WHERE NOT in_burst) AS normal_snapshots FROM l GROUP BY source),
a AS (SELECT source, in_burst, q.{field} AS {field}
      FROM (SELECT source, in_burst, unnest(queries) AS q FROM l)),
p AS (SELECT source, {field}, count(*) FILTER (WHERE in_burst) AS burst_sessions,
             count(*) FILTER (WHERE NOT in_burst) AS normal_sessions
      FROM a WHERE {field} IS NOT NULL GROUP BY ALL),
r AS (SELECT p.*, burst_snapshots, normal_snapshots,
             CASE WHEN burst_snapshots > 0 THEN CAST(burst_sessions AS DOUBLE) / burst_snapshots END
               AS burst_sessions_per_snapshot,
             CASE WHEN normal_snapshots > 0 THEN CAST(normal_sessions AS DOUBLE) / normal_snapshots END
               AS normal_sessions_per_snapshot
      FROM p JOIN t USING (source))
SELECT source, {field}, burst_snapshots, normal_snapshots, burst_sessions, normal_sessions,
       burst_sessions_per_snapshot, normal_sessions_per_snapshot,
       CASE WHEN normal_sessions_per_snapshot > 0
            THEN burst_sessions_per_snapshot / normal_sessions_per_snapshot END AS lift
FROM r
"""


APPLICATION_BURST_LIFT_SQL = _burst_lift_sql("application_name")
WAIT_TYPE_BURST_LIFT_SQL = _burst_lift_sql("wait_event_type")

APPLICATION_LOAD_CORRELATION_SQL = f"""
WITH s AS (SELECT DISTINCT source, hostname, timestamp, load_avg_1m, queries FROM snapshots),
apps AS (SELECT DISTINCT source, a.application_name AS application_name
         FROM (SELECT source, unnest(queries) AS a FROM s) WHERE a.application_name IS NOT NULL),
grid AS (
  SELECT apps.source, apps.application_name, s.load_avg_1m AS y,
         len(list_filter(s.queries, lambda q: q.application_name = apps.application_name)) AS x
  FROM apps JOIN s ON apps.source = s.source
)
SELECT source, application_name, count(*) FILTER (WHERE x > 0) AS snapshots_with_app,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM grid GROUP BY ALL
"""

LOAD_SESSION_CORRELATION_SQL = f"""
WITH s AS ({DISTINCT_HEADER})
SELECT source, count(*) AS snapshot_count,
       CASE WHEN count(*) < 2 OR var_pop(load_avg_1m) = 0 OR var_pop(active_query_count) = 0 THEN NULL
            ELSE corr(load_avg_1m, active_query_count) END AS correlation
FROM s GROUP BY source
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH s AS ({DISTINCT_HEADER})
SELECT source, CAST((epoch_us(timestamp) // 3600000000) % 24 AS INTEGER) AS hour_of_day, count(*) AS snapshot_count,
       avg(load_avg_1m) AS avg_load, max(load_avg_1m) AS max_load, avg(active_query_count) AS avg_query_count
FROM s GROUP BY ALL
"""

FLEET_SUMMARY_SQL = f"""
WITH s AS ({DISTINCT_HEADER})
SELECT source, count(*) AS snapshot_count, {utc('min(timestamp)')} AS first_ts, {utc('max(timestamp)')} AS last_ts,
       avg(load_avg_1m) AS avg_load, max(load_avg_1m) AS max_load, max(active_query_count) AS max_query_count,
       count(*) FILTER (WHERE active_query_count = 0) AS empty_snapshots,
       count(*) FILTER (WHERE load_avg_1m > 30) AS high_load_snapshots
FROM s GROUP BY source
"""

SNAPSHOT_SEVERITY_SQL = f"""
WITH s AS (SELECT *, 'load_avg_1m' AS load_metric, 'active_query_count' AS count_metric
           FROM ({DISTINCT_HEADER}))
SELECT source, hostname, {utc('timestamp')} AS timestamp, load_avg_1m, active_query_count,
       {severity('load_avg_1m', 'l.warning', 'l.critical')} AS load_severity,
       {severity('active_query_count', 'c.warning', 'c.critical')} AS count_severity
FROM s JOIN severity_rules l ON l.metric = s.load_metric
       JOIN severity_rules c ON c.metric = s.count_metric
"""

LATEST_PER_SOURCE_SQL = f"""
WITH s AS ({DISTINCT_HEADER}),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY timestamp DESC, hostname ASC) AS rn FROM s)
SELECT source, hostname, {utc('timestamp')} AS timestamp, load_avg_1m AS load, active_query_count AS queries
FROM r WHERE rn = 1
"""

PEAK_PER_SOURCE_SQL = f"""
WITH s AS ({DISTINCT_HEADER}),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY load_avg_1m DESC, timestamp ASC, hostname ASC) AS rn FROM s)
SELECT source, hostname, {utc('timestamp')} AS timestamp, load_avg_1m, active_query_count FROM r WHERE rn = 1
"""

PEAK_WITH_CAUSE_SQL = f"""
WITH p AS (
  SELECT source, timestamp AS peak_time, load_avg_1m AS peak_load, active_query_count AS peak_query_count
  FROM ({DISTINCT_HEADER}) s
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY load_avg_1m DESC, timestamp ASC, hostname ASC) = 1
),
e AS ({SESSIONS}),
band AS (SELECT e.source, e.q FROM e JOIN p ON e.source = p.source
         WHERE e.timestamp BETWEEN p.peak_time - INTERVAL 150 SECOND AND p.peak_time + INTERVAL 150 SECOND),
ta AS (SELECT source, q.application_name AS v, count(*) AS n FROM band WHERE q.application_name IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY source ORDER BY n DESC, v ASC) = 1),
tw AS (SELECT source, q.wait_event_type AS v, count(*) AS n FROM band WHERE q.wait_event_type IS NOT NULL GROUP BY 1, 2
       QUALIFY row_number() OVER (PARTITION BY source ORDER BY n DESC, v ASC) = 1)
SELECT p.source, {utc('p.peak_time')} AS peak_time, p.peak_load, p.peak_query_count,
       ta.v AS top_application, coalesce(ta.n, 0) AS top_application_sessions,
       tw.v AS top_wait_event_type, coalesce(tw.n, 0) AS top_wait_sessions
FROM p LEFT JOIN ta ON p.source = ta.source LEFT JOIN tw ON p.source = tw.source
"""

HIGH_LOAD_RUNS_SQL = f"""
WITH s AS ({DISTINCT_HEADER}),
o AS (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(load_avg_1m) OVER w AS prev_load
      FROM s WINDOW w AS (PARTITION BY hostname ORDER BY timestamp)),
f AS (SELECT *, load_avg_1m > 30 AS high,
             load_avg_1m > 30 AND NOT coalesce(prev_load > 30 AND epoch_us(timestamp) - epoch_us(prev_ts) <= 7500000, FALSE)
               AS starts
      FROM o),
g AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY hostname ORDER BY timestamp) AS run FROM f)
SELECT any_value(source) AS source, hostname, {utc('min(timestamp)')} AS start_time, {utc('max(timestamp)')} AS end_time,
       count(*) AS snapshot_count, max(load_avg_1m) AS peak_load, max(active_query_count) AS max_query_count
FROM g WHERE high GROUP BY hostname, run
"""

HOURLY_BASELINE_OUTLIERS_SQL = f"""
WITH s AS (SELECT DISTINCT source, hostname, timestamp, load_avg_1m FROM snapshots),
b AS (SELECT *,
        count(load_avg_1m) OVER w AS baseline_count, avg(load_avg_1m) OVER w AS baseline_mean,
        stddev_pop(load_avg_1m) OVER w AS baseline_stddev
      FROM s
      WINDOW w AS (PARTITION BY hostname ORDER BY timestamp
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW))
SELECT hostname, source, {utc('timestamp')} AS timestamp, load_avg_1m, baseline_count, baseline_mean, baseline_stddev,
       (load_avg_1m - baseline_mean) / baseline_stddev AS z_score
FROM b WHERE baseline_count >= 60 AND baseline_stddev > 0 AND load_avg_1m > baseline_mean + 3 * baseline_stddev
"""

CADENCE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT hostname, timestamp FROM snapshots),
p AS (SELECT hostname, lag(timestamp) OVER (PARTITION BY hostname ORDER BY timestamp) AS prev, timestamp FROM t)
SELECT hostname, {utc('prev')} AS gap_start, {utc('timestamp')} AS gap_end,
       CAST((epoch_us(timestamp) - epoch_us(prev)) // 1000 AS BIGINT) AS gap_ms
FROM p WHERE prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 7500000
"""

DAILY_COVERAGE_SQL = f"""
WITH t AS (SELECT DISTINCT hostname, timestamp FROM snapshots),
p AS (SELECT hostname, timestamp, lag(timestamp) OVER (PARTITION BY hostname ORDER BY timestamp) AS prev FROM t),
g AS (SELECT hostname, CAST({utc('timestamp')} AS DATE) AS day, count(*) AS gap_count,
             sum((epoch_us(timestamp) - epoch_us(prev)) / 1e6 - 5) AS missed_seconds
      FROM p WHERE prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 7500000 GROUP BY ALL),
d AS (SELECT hostname, CAST({utc('timestamp')} AS DATE) AS day, count(*) AS snapshot_count,
             {utc('min(timestamp)')} AS first_ts, {utc('max(timestamp)')} AS last_ts FROM t GROUP BY ALL)
SELECT d.hostname, d.day, snapshot_count, first_ts, last_ts, coalesce(gap_count, 0) AS gap_count,
       coalesce(missed_seconds, 0.0) AS missed_seconds
FROM d LEFT JOIN g ON d.hostname = g.hostname AND d.day = g.day
"""

REPEATED_SNAPSHOTS_SQL = f"""
SELECT hostname, {utc('timestamp')} AS timestamp, count(*) AS copies FROM snapshots GROUP BY ALL HAVING count(*) > 1
"""

COUNT_MISMATCH_SQL = f"""
SELECT DISTINCT hostname, {utc('timestamp')} AS timestamp, active_query_count, CAST(len(queries) AS INTEGER) AS array_size
FROM snapshots WHERE active_query_count IS DISTINCT FROM len(queries)
"""
