"""DuckDB SQL stating what each change-feed report returns.

Queries run over the stored tables registered as views under their names.
"""

IMAGE = 'id, "Number", customer_id, status, total, issued_on, notes, tags, created_at, updated_at, currency'
VALID = "id IS NOT NULL AND updated_at IS NOT NULL"

COMPACT_CHANGES_SQL = f"""SELECT {IMAGE}, landed_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, landed_at DESC) AS r
  FROM invoice_changes WHERE {VALID}) WHERE r = 1"""

CHANGE_DUPLICATES_SQL = f"""SELECT id, updated_at, landed_at, batch_id, count(*) AS copies
FROM invoice_changes GROUP BY {IMAGE}, landed_at, batch_id HAVING count(*) >= 2"""

REDELIVERED_CHANGES_SQL = f"""WITH p AS (SELECT DISTINCT {IMAGE}, batch_id FROM invoice_changes)
SELECT id, updated_at, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS batches
FROM p GROUP BY {IMAGE} HAVING count(*) >= 2"""

STALE_CHANGES_SQL = f"""WITH v AS (SELECT id, updated_at, landed_at FROM invoice_changes WHERE {VALID}),
t AS (SELECT DISTINCT id, updated_at, landed_at FROM v),
n AS (SELECT t.*, (SELECT max(v.updated_at) FROM v WHERE v.id = t.id AND v.landed_at < t.landed_at) AS newer_updated_at
      FROM t)
SELECT id, updated_at, landed_at, newer_updated_at FROM n WHERE newer_updated_at > updated_at"""

HOT_KEYS_TOP_SQL = """SELECT id, changes, rank FROM (
  SELECT id, count(*) AS changes, row_number() OVER (ORDER BY count(*) DESC, id)::INTEGER AS rank
  FROM invoice_changes WHERE id IS NOT NULL GROUP BY id) WHERE rank <= 20"""

LANDING_VOLUME_SQL = f"""SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE {VALID}) AS valid_rows,
  count(DISTINCT id) AS distinct_ids, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM invoice_changes GROUP BY batch_id"""

CHANGE_LATENCY_SQL = f"""WITH v AS (
  SELECT date_trunc('hour', landed_at) AS hour_start, (epoch_us(landed_at) - epoch_us(updated_at)) / 1e6 AS latency
  FROM invoice_changes WHERE {VALID})
SELECT hour_start, count(*) AS rows, avg(latency) AS mean_latency_seconds, max(latency) AS max_latency_seconds,
  count(*) FILTER (WHERE latency > 3600) AS late_rows
FROM v GROUP BY hour_start"""

CHECK_UNIQUE_KEY_SQL = """SELECT id, count(*) AS rows FROM invoice_changes GROUP BY id HAVING count(*) > 1 OR id IS NULL"""

INGEST_CHANGES_SQL = f"""SELECT {IMAGE}, min(landed_at) AS landed_at, first(batch_id ORDER BY landed_at, batch_id) AS batch_id
FROM invoice_changes WHERE {VALID} GROUP BY {IMAGE}"""

RUN_ALERTS_STREAM_SQL = """WITH e AS (SELECT DISTINCT ON (seq) * FROM sync_runs WHERE status = 'error')
SELECT source_alias, date_trunc('hour', started_at) AS window_start,
  date_trunc('hour', started_at) + INTERVAL 1 HOUR AS window_end,
  count(*) AS errors, count(DISTINCT (source_schema, source_table)) AS tables
FROM e GROUP BY source_alias, date_trunc('hour', started_at) HAVING count(*) >= 3"""

QUARANTINE_REASONS_SQL = """WITH r AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, id,
    CASE WHEN id IS NULL THEN 'null_id' WHEN updated_at IS NULL THEN 'null_cursor'
         WHEN total IS NOT NULL AND abs(total) >= 10000000000 THEN 'value_does_not_fit' END AS reason
  FROM invoice_changes)
SELECT day, reason, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM r WHERE reason IS NOT NULL
GROUP BY day, reason"""

SQL = {
    "quarantine_reasons": QUARANTINE_REASONS_SQL,
    "compact_changes": COMPACT_CHANGES_SQL,
    "change_duplicates": CHANGE_DUPLICATES_SQL,
    "redelivered_changes": REDELIVERED_CHANGES_SQL,
    "stale_changes": STALE_CHANGES_SQL,
    "hot_keys_top": HOT_KEYS_TOP_SQL,
    "landing_volume": LANDING_VOLUME_SQL,
    "change_latency": CHANGE_LATENCY_SQL,
    "check_unique_key": CHECK_UNIQUE_KEY_SQL,
    "ingest_changes": INGEST_CHANGES_SQL,
    "run_alerts_stream": RUN_ALERTS_STREAM_SQL,
}
