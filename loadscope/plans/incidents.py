"""Jobs over incident extraction requests."""

from __future__ import annotations

from loadscope.operators import incidents
from loadscope.plans.sql_parts import utc
from loadscope.sources.tables import read_table


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "incident_windows"), read_table(spark, data_dir, "snapshots")


def extract_incident_interval(spark, data_dir):
    """Each valid request's snapshots over whole minutes, end minute included."""
    return incidents.extract_incident_interval(*_inputs(spark, data_dir))


def incident_request_problems(spark, data_dir):
    """Extraction requests that cannot run, with the reason."""
    checked = incidents.request_validity(read_table(spark, data_dir, "incident_windows"))
    return checked.where("NOT is_valid").select("request_id", "incident_id", "period", "source",
                                                "start_minute", "end_minute", "problem")


def extract_quick_stats(spark, data_dir):
    """Count and min, max and mean load of each valid request."""
    return incidents.extract_quick_stats(*_inputs(spark, data_dir))


def incident_spike_summary(spark, data_dir):
    """Peak moment and top application and wait type of each spike window."""
    return incidents.incident_spike_summary(*_inputs(spark, data_dir))


def compare_spike_to_normal(spark, data_dir):
    """Each incident's spike period against its normal period."""
    return incidents.compare_spike_to_normal(*_inputs(spark, data_dir))


# Reference SQL for the incident jobs, over the tables as views.


_MINUTE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_VALID_REQUESTS = f"""
WITH t AS (SELECT *, regexp_replace(start_minute, '^\\s+|\\s+$', '', 'g') AS s_txt,
                  regexp_replace(end_minute, '^\\s+|\\s+$', '', 'g') AS e_txt FROM incident_windows),
p AS (SELECT *, CASE WHEN regexp_full_match(s_txt, '{_MINUTE}') THEN try_strptime(s_txt, '%Y-%m-%dT%H:%M') END AS start_ts,
                CASE WHEN regexp_full_match(e_txt, '{_MINUTE}') THEN try_strptime(e_txt, '%Y-%m-%dT%H:%M') END AS end_ts
      FROM t)
SELECT request_id, incident_id, period, source, start_ts, end_ts + INTERVAL 1 MINUTE AS end_excl FROM p
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts
"""

_SELECTED = f"""
SELECT v.request_id, v.incident_id, v.period, v.source, s.hostname, s.ts, s.load_avg_1m, s.active_query_count, s.queries
FROM ({_VALID_REQUESTS}) v
JOIN (SELECT DISTINCT source, hostname, {utc('timestamp')} AS ts, load_avg_1m, active_query_count, queries FROM snapshots) s
  ON s.source = v.source AND s.ts >= v.start_ts AND s.ts < v.end_excl
"""

REQUEST_INTERVALS_SQL = f"""
SELECT request_id, incident_id, period, source, hostname, ts AS timestamp, load_avg_1m, active_query_count
FROM ({_SELECTED})
"""

REQUEST_LOAD_STATS_SQL = f"""
WITH sel AS ({_SELECTED}),
st AS (SELECT request_id, count(*) AS n, min(load_avg_1m) AS mn, max(load_avg_1m) AS mx, avg(load_avg_1m) AS av
       FROM sel GROUP BY request_id)
SELECT v.request_id, v.incident_id, v.period, coalesce(st.n, 0) AS snapshot_count, st.mn AS min_load,
       st.mx AS max_load, st.av AS avg_load
FROM ({_VALID_REQUESTS}) v LEFT JOIN st ON v.request_id = st.request_id
"""

SPIKE_PEAK_AND_CAUSE_SQL = f"""
WITH sel AS (SELECT * FROM ({_SELECTED}) WHERE period = 'spike'),
pk AS (SELECT request_id, count(*) OVER (PARTITION BY request_id) AS n, ts, load_avg_1m, active_query_count
       FROM sel QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY load_avg_1m DESC, ts ASC, hostname ASC) = 1),
e AS (SELECT request_id, unnest(queries) AS q FROM sel),
ta AS (SELECT request_id, q.application_name AS v, count(*) AS c FROM e WHERE q.application_name IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c DESC, v ASC) = 1),
tw AS (SELECT request_id, q.wait_event_type AS v, count(*) AS c FROM e WHERE q.wait_event_type IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c DESC, v ASC) = 1)
SELECT v.request_id, v.incident_id, v.source, coalesce(pk.n, 0) AS snapshot_count, pk.ts AS peak_time,
       pk.load_avg_1m AS peak_load, pk.active_query_count AS peak_query_count,
       ta.v AS top_application, coalesce(ta.c, 0) AS top_application_sessions,
       tw.v AS top_wait_event_type, coalesce(tw.c, 0) AS top_wait_sessions
FROM ({_VALID_REQUESTS}) v LEFT JOIN pk ON v.request_id = pk.request_id
LEFT JOIN ta ON v.request_id = ta.request_id LEFT JOIN tw ON v.request_id = tw.request_id
WHERE v.period = 'spike'
"""

PERIOD_COMPARISON_SQL = f"""
WITH v AS ({_VALID_REQUESTS}),
pair AS (SELECT incident_id FROM v GROUP BY incident_id
         HAVING count(*) FILTER (WHERE period = 'normal') = 1 AND count(*) FILTER (WHERE period = 'spike') = 1),
sel AS (SELECT * FROM ({_SELECTED}) WHERE incident_id IN (SELECT incident_id FROM pair) AND period IN ('normal', 'spike')),
n AS (SELECT pair.incident_id,
             count(sel.ts) FILTER (WHERE sel.period = 'normal') AS nn,
             count(sel.ts) FILTER (WHERE sel.period = 'spike') AS ns,
             avg(sel.load_avg_1m) FILTER (WHERE sel.period = 'normal') AS ln,
             avg(sel.load_avg_1m) FILTER (WHERE sel.period = 'spike') AS ls,
             avg(sel.active_query_count) FILTER (WHERE sel.period = 'normal') AS qn,
             avg(sel.active_query_count) FILTER (WHERE sel.period = 'spike') AS qs
      FROM pair LEFT JOIN sel ON pair.incident_id = sel.incident_id GROUP BY pair.incident_id),
e AS (SELECT incident_id, period, unnest(queries) AS q FROM sel),
f AS (
  SELECT incident_id, 'application' AS facet, q.application_name AS facet_value,
         count(*) FILTER (WHERE period = 'normal') AS sn, count(*) FILTER (WHERE period = 'spike') AS ss
  FROM e GROUP BY 1, 2, 3
  UNION ALL
  SELECT incident_id, 'wait_event_type', q.wait_event_type,
         count(*) FILTER (WHERE period = 'normal'), count(*) FILTER (WHERE period = 'spike')
  FROM e GROUP BY 1, 2, 3
),
rows AS (
  SELECT f.incident_id, f.facet, f.facet_value,
         CASE WHEN n.nn > 0 THEN f.sn / n.nn END AS normal_value,
         CASE WHEN n.ns > 0 THEN f.ss / n.ns END AS spike_value
  FROM f JOIN n ON f.incident_id = n.incident_id
  UNION ALL SELECT incident_id, 'load', NULL, ln, ls FROM n
  UNION ALL SELECT incident_id, 'sessions', NULL, qn, qs FROM n
)
SELECT incident_id, facet, facet_value, CAST(normal_value AS DOUBLE) AS normal_value,
       CAST(spike_value AS DOUBLE) AS spike_value, spike_value - normal_value AS difference,
       CASE WHEN normal_value <> 0 THEN spike_value / normal_value END AS ratio
FROM rows
"""
