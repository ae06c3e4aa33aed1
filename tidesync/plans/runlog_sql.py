"""DuckDB SQL stating what each run-log report returns.

Each constant is a query over the stored tables registered as views under
their own names; tests run it and compare the rows with the Spark report.
They are written independently of the Spark plans (windows over whole
tables, correlated subqueries), as a second statement of the same rules.
"""

# Distinct runs: rows sharing a seq are copies.
RUNS = "WITH runs AS (SELECT DISTINCT ON (seq) * FROM sync_runs)"
TABLE = "source_alias, source_schema, source_table"

FOLD_STATE_SQL = f"""{RUNS}
SELECT {TABLE},
  arg_max_null(target_table, seq) AS target_table,
  arg_max_null(mode, seq) AS mode,
  arg_max_null(incremental_column, seq) AS incremental_column,
  arg_max(last_value, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value,
  arg_max_null(last_value_column, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value_column,
  arg_max_null(finished_at, seq) AS last_run_at,
  arg_max_null(status, seq) AS last_status,
  arg_max_null(error_message, seq) AS last_error,
  arg_max_null(rows_loaded, seq) AS rows_loaded_last,
  sum(rows_loaded)::BIGINT AS rows_loaded_total,
  arg_max(location, seq) FILTER (WHERE location IS NOT NULL) AS location
FROM runs GROUP BY {TABLE}"""

STATE_REPORT_SQL = f"""SELECT {TABLE}, target_table, mode, last_value, last_run_at, last_status,
  rows_loaded_last, rows_loaded_total
FROM ({FOLD_STATE_SQL}) s ORDER BY source_alias, source_schema, source_table"""

RECENT_RUNS_SQL = f"""{RUNS}
SELECT seq, run_id, {TABLE}, target_table, mode, status, rows_loaded, started_at, finished_at
FROM runs ORDER BY started_at DESC, seq DESC LIMIT 50"""

STATE_AS_OF_SQL = f"""WITH runs AS (SELECT DISTINCT ON (seq) * FROM sync_runs
                  WHERE started_at < TIMESTAMPTZ '2026-06-12 00:00:00+00')
SELECT {TABLE},
  arg_max_null(status, seq) AS last_status,
  arg_max_null(finished_at, seq) AS last_run_at,
  arg_max(last_value, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value,
  arg_max_null(last_value_column, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value_column,
  sum(rows_loaded)::BIGINT AS rows_loaded_total
FROM runs GROUP BY {TABLE}"""

_ISLANDS = f"""{RUNS},
numbered AS (
  SELECT *, sum(CASE WHEN status = 'error' THEN 0 ELSE 1 END)
              OVER (PARTITION BY {TABLE} ORDER BY seq) AS island,
            max(seq) OVER (PARTITION BY {TABLE}) AS table_last_seq
  FROM runs),
streaks AS (
  SELECT {TABLE}, island, count(*) AS streak_runs, min(seq) AS first_seq, max(seq) AS last_seq,
    arg_min(started_at, seq) AS streak_start, arg_max(started_at, seq) AS streak_end,
    any_value(table_last_seq) AS table_last_seq
  FROM numbered WHERE status = 'error' GROUP BY {TABLE}, island)"""

LONGEST_FAILURE_STREAKS_SQL = f"""{_ISLANDS}
SELECT {TABLE}, streak_runs, streak_start, streak_end, last_seq = table_last_seq AS open
FROM (SELECT *, row_number() OVER (PARTITION BY {TABLE} ORDER BY streak_runs DESC, first_seq) AS r FROM streaks)
WHERE r = 1"""

RECOVERY_TIMES_SQL = f"""{_ISLANDS}
SELECT s.source_alias, s.source_schema, s.source_table, s.first_seq, s.streak_start AS failed_at,
  s.streak_runs AS failed_runs, n.finished_at AS recovered_at,
  (epoch_us(n.finished_at) - epoch_us(s.streak_start)) / 1e6 AS downtime_seconds
FROM streaks s JOIN numbered n
  ON n.source_alias = s.source_alias AND n.source_schema = s.source_schema
 AND n.source_table = s.source_table AND n.island = s.island + 1 AND n.status <> 'error'
WHERE n.status = 'ok'"""

CURSOR_CHANGES_SQL = f"""{RUNS},
w AS (SELECT {TABLE}, seq, incremental_column,
        lag(incremental_column) OVER (PARTITION BY {TABLE} ORDER BY seq) AS prev,
        row_number() OVER (PARTITION BY {TABLE} ORDER BY seq) AS rn
      FROM runs)
SELECT {TABLE}, seq, prev AS from_column, incremental_column AS to_column
FROM w WHERE rn > 1 AND prev IS DISTINCT FROM incremental_column"""

WATERMARK_REGRESSIONS_SQL = f"""{RUNS},
w AS (SELECT {TABLE}, seq, last_value,
        lag(last_value) OVER (PARTITION BY {TABLE}, last_value_column ORDER BY seq) AS prev
      FROM runs WHERE last_value IS NOT NULL)
SELECT {TABLE}, seq, prev AS previous_value, last_value
FROM w
WHERE prev IS NOT NULL AND CASE
  WHEN regexp_full_match(last_value, '[0-9]+') AND regexp_full_match(prev, '[0-9]+')
    THEN TRY_CAST(last_value AS DECIMAL(38,0)) < TRY_CAST(prev AS DECIMAL(38,0))
  WHEN regexp_full_match(last_value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
   AND regexp_full_match(prev, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
    THEN TRY_CAST(last_value AS TIMESTAMP) < TRY_CAST(prev AS TIMESTAMP)
  ELSE FALSE END"""

RETRY_FAILED_SQL = f"""{RUNS},
agg AS (SELECT {TABLE},
  arg_max_null(status, seq) AS last_status,
  arg_max_null(target_table, seq) AS target_table,
  arg_max_null(mode, seq) AS mode,
  arg_max_null(incremental_column, seq) AS incremental_column,
  arg_max(last_value, seq) FILTER (WHERE last_value IS NOT NULL) AS resume_value,
  arg_max_null(last_value_column, seq) FILTER (WHERE last_value IS NOT NULL) AS resume_column,
  arg_max_null(started_at, seq) AS failed_at,
  arg_max_null(error_message, seq) AS last_error,
  max(seq) FILTER (WHERE status = 'ok') AS last_ok
  FROM runs GROUP BY {TABLE})
SELECT a.source_alias, a.source_schema, a.source_table, a.target_table, a.mode, a.incremental_column,
  a.resume_value, a.resume_column, a.failed_at, a.last_error,
  (SELECT count(*) FROM runs r WHERE r.source_alias = a.source_alias AND r.source_schema = a.source_schema
     AND r.source_table = a.source_table AND r.status = 'error'
     AND (a.last_ok IS NULL OR r.seq > a.last_ok)) AS failed_runs
FROM agg a WHERE a.last_status = 'error'"""

TABLE_FRESHNESS_SQL = f"""{RUNS}
SELECT {TABLE}, max(finished_at) FILTER (WHERE status = 'ok') AS last_ok_at,
  (epoch_us(TIMESTAMPTZ '2026-06-15 10:00:00+00') - epoch_us(max(finished_at) FILTER (WHERE status = 'ok'))) / 1e6
    AS staleness_seconds,
  arg_max_null(status, seq) AS last_status
FROM runs GROUP BY {TABLE}"""

MISSED_SCHEDULE_SLOTS_SQL = """WITH sources AS (
  SELECT DISTINCT source_alias FROM sync_runs WHERE starts_with(run_id, 'scheduled__')),
slots AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-06-08 10:00:00+00',
                                        TIMESTAMPTZ '2026-06-15 09:00:00+00', INTERVAL 1 HOUR)) AS slot_start)
SELECT s.source_alias, t.slot_start
FROM sources s CROSS JOIN slots t
WHERE NOT EXISTS (
  SELECT 1 FROM sync_runs r WHERE r.source_alias = s.source_alias
    AND r.run_id = 'scheduled__' || strftime(timezone('UTC', t.slot_start), '%Y-%m-%dT%H:%M:%S') || '+00:00')"""

OVERLAPPING_RUNS_SQL = f"""{RUNS}
SELECT a.source_alias, a.source_schema, a.source_table, a.seq AS seq_a, b.seq AS seq_b
FROM runs a JOIN runs b
  ON a.source_alias = b.source_alias AND a.source_schema = b.source_schema AND a.source_table = b.source_table
 AND a.seq < b.seq AND a.started_at < b.finished_at AND b.started_at < a.finished_at"""

DAILY_LOAD_VOLUME_SQL = f"""{RUNS}
SELECT source_alias, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE status = 'ok') AS ok_runs,
  count(*) FILTER (WHERE status = 'error') AS error_runs,
  coalesce(sum(rows_loaded) FILTER (WHERE status = 'ok'), 0)::BIGINT AS rows_loaded,
  coalesce(sum(rows_deleted) FILTER (WHERE status = 'ok'), 0)::BIGINT AS rows_deleted
FROM runs GROUP BY ALL"""

SLOWEST_RUNS_SQL = f"""{RUNS},
d AS (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds FROM runs),
r AS (SELECT *, row_number() OVER (PARTITION BY source_alias ORDER BY duration_seconds DESC, seq) AS rank FROM d)
SELECT {TABLE}, seq, duration_seconds, rank::INTEGER AS rank FROM r WHERE rank <= 5"""

ERROR_DIGEST_SQL = f"""{RUNS},
e AS (SELECT *, regexp_replace(regexp_replace(regexp_extract(coalesce(error_message, ''), '^[^\\r\\n]*'),
                   '[0-9]+', '#', 'g'), '^\\s+|\\s+$', '', 'g') AS signature
      FROM runs WHERE status = 'error')
SELECT signature, count(*) AS runs,
  count(DISTINCT (source_alias, source_schema, source_table)) AS tables,
  min(started_at) AS first_seen, max(started_at) AS last_seen
FROM e GROUP BY signature"""

LOAD_ANOMALIES_SQL = f"""{RUNS},
b AS (SELECT {TABLE}, seq, rows_loaded,
  count(*) OVER w AS n, avg(rows_loaded) OVER w AS baseline_mean, stddev_pop(rows_loaded) OVER w AS baseline_std
  FROM runs WHERE status = 'ok' AND mode = 'incremental'
  WINDOW w AS (PARTITION BY {TABLE} ORDER BY seq ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT {TABLE}, seq, rows_loaded, baseline_mean, baseline_std FROM b
WHERE n = 24 AND rows_loaded > baseline_mean + 4 * baseline_std AND rows_loaded > baseline_mean + 10"""

TABLE_RUN_STATS_SQL = f"""{RUNS},
d AS (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration FROM runs)
SELECT {TABLE}, count(*) AS runs, count(*) FILTER (WHERE status = 'ok') AS ok_runs,
  count(*) FILTER (WHERE status = 'error') AS error_runs, sum(rows_loaded)::BIGINT AS rows_loaded,
  avg(duration) AS mean_duration_seconds, max(duration) AS max_duration_seconds,
  min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM d GROUP BY {TABLE}"""

ROWS_LOADED_RUNNING_TOTAL_SQL = f"""{RUNS}
SELECT {TABLE}, seq, rows_loaded,
  sum(rows_loaded) OVER (PARTITION BY {TABLE} ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM runs"""

RUN_SUMMARY_SQL = """WITH runs AS (SELECT DISTINCT ON (seq) * FROM sync_runs
                  WHERE run_id = 'scheduled__2026-06-15T09:00:00+00:00'),
agg AS (SELECT source_alias, count(DISTINCT (source_schema, source_table)) AS tables,
          count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'error') AS error,
          sum(rows_loaded) FILTER (WHERE status = 'ok') AS rows
        FROM runs GROUP BY source_alias),
src AS (SELECT DISTINCT lower(source_alias) AS source_alias FROM source_config WHERE active)
SELECT s.source_alias, coalesce(a.tables, 0)::BIGINT AS tables, coalesce(a.ok, 0)::BIGINT AS ok,
  coalesce(a.error, 0)::BIGINT AS error, coalesce(a.rows, 0)::BIGINT AS rows,
  coalesce(a.error, 0) = 0 AS success
FROM src s LEFT JOIN agg a USING (source_alias)"""

REPLICA_VERSION_AS_OF_SQL = f"""WITH runs AS (SELECT DISTINCT ON (seq) * FROM sync_runs
  WHERE status = 'ok' AND location IS NOT NULL AND finished_at <= TIMESTAMPTZ '2026-06-12 00:00:00+00')
SELECT {TABLE}, arg_max(location, seq) AS location, max(seq) AS seq,
  arg_max_null(finished_at, seq) AS finished_at, arg_max_null(last_value, seq) AS last_value
FROM runs GROUP BY {TABLE}"""

OBSOLETE_VERSIONS_SQL = f"""{RUNS},
cur AS (SELECT {TABLE}, arg_max(location, seq) AS location FROM runs WHERE location IS NOT NULL GROUP BY {TABLE}),
w AS (SELECT {TABLE}, location, min(seq) AS seq, arg_min(finished_at, seq) AS finished_at
      FROM runs WHERE location IS NOT NULL GROUP BY {TABLE}, location)
SELECT w.source_alias, w.source_schema, w.source_table, w.location, w.seq, w.finished_at
FROM w WHERE w.location NOT IN (SELECT location FROM cur)
  AND w.finished_at < TIMESTAMPTZ '2026-06-15 10:00:00+00' - INTERVAL 24 HOUR"""

OVERDUE_ALERTS_STREAM_SQL = """WITH d AS (SELECT DISTINCT ON (seq) * FROM sync_runs),
b AS (SELECT source_alias, source_schema, source_table, finished_at AS t FROM d WHERE status = 'ok'
  UNION SELECT source_alias, source_schema, source_table, min(started_at) FROM d GROUP BY ALL),
w AS (SELECT b.*, t + INTERVAL 2 HOUR AS overdue_since, lead(t) OVER (PARTITION BY source_alias, source_schema, source_table ORDER BY t) AS resolved_at FROM b)
SELECT source_alias, source_schema, source_table, overdue_since, resolved_at,
  (SELECT count(*) FROM d WHERE d.status = 'error' AND d.source_alias = w.source_alias AND d.source_schema = w.source_schema AND d.source_table = w.source_table
     AND d.finished_at >= w.t AND (w.resolved_at IS NULL OR d.finished_at < w.resolved_at)) AS failed_runs
FROM w WHERE overdue_since < coalesce(resolved_at, (SELECT max(finished_at) FROM d))"""

SQL = {
    "overdue_alerts_stream": OVERDUE_ALERTS_STREAM_SQL,
    "fold_state": FOLD_STATE_SQL,
    "state_report": STATE_REPORT_SQL,
    "recent_runs": RECENT_RUNS_SQL,
    "state_as_of": STATE_AS_OF_SQL,
    "longest_failure_streaks": LONGEST_FAILURE_STREAKS_SQL,
    "recovery_times": RECOVERY_TIMES_SQL,
    "cursor_changes": CURSOR_CHANGES_SQL,
    "watermark_regressions": WATERMARK_REGRESSIONS_SQL,
    "retry_failed": RETRY_FAILED_SQL,
    "table_freshness": TABLE_FRESHNESS_SQL,
    "missed_schedule_slots": MISSED_SCHEDULE_SLOTS_SQL,
    "overlapping_runs": OVERLAPPING_RUNS_SQL,
    "daily_load_volume": DAILY_LOAD_VOLUME_SQL,
    "slowest_runs": SLOWEST_RUNS_SQL,
    "error_digest": ERROR_DIGEST_SQL,
    "load_anomalies": LOAD_ANOMALIES_SQL,
    "table_run_stats": TABLE_RUN_STATS_SQL,
    "rows_loaded_running_total": ROWS_LOADED_RUNNING_TOTAL_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "replica_version_as_of": REPLICA_VERSION_AS_OF_SQL,
    "obsolete_versions": OBSOLETE_VERSIONS_SQL,
}
