"""DuckDB SQL stating what each invoice job and check returns.

Queries run over the stored tables registered as views under their names.
Where a job writes, the SQL states the end state it must leave, not the way
there. ``W`` is the stored watermark of the invoices table from updated_at.
"""

W = """w AS (
  SELECT CAST(arg_max(last_value, seq) || '+00' AS TIMESTAMPTZ) AS w, arg_max(last_value, seq) AS w_text
  FROM sync_runs
  WHERE source_alias = 'billing' AND source_schema = 'public' AND source_table = 'invoices'
    AND last_value IS NOT NULL AND last_value_column = 'updated_at')"""
RUN_TIME = "TIMESTAMPTZ '2026-06-15 10:00:00+00'"
FIXED_W = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
LINEAGE = f"{RUN_TIME} AS _etl_synced_at, 'billing' AS _etl_source_alias, 'public' AS _etl_source_schema, 'invoices' AS _etl_source_table"
SRC_AS_REPLICA = """s.id, s."Number" AS number, s.customer_id, s.status, CAST(s.total AS DECIMAL(12,2)) AS total, s.issued_on,
  s.notes, CAST(to_json(s.tags) AS VARCHAR) AS tags"""
REPLICA_COLS = """r.id, r.number, r.customer_id, r.status, r.total, r.issued_on, r.notes, r.tags, r.legacy_code,
  r.created_at, r.updated_at, r._etl_synced_at, r._etl_source_alias, r._etl_source_schema, r._etl_source_table"""
WATERMARK_TEXT = "regexp_replace(strftime(timezone('UTC', {x}), '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '')"

SCAN_TABLE_SQL = "SELECT * FROM invoices"

SCAN_PUSHDOWN_SQL = f"SELECT id, updated_at FROM invoices WHERE updated_at > {FIXED_W}"

DISTINCT_KEYS_SQL = "SELECT DISTINCT id FROM invoices"

NORMALIZE_COLUMNS_SQL = """SELECT id, "Number" AS number, customer_id, status, total, issued_on, notes, tags,
  created_at, updated_at, currency FROM invoices"""

ADD_LINEAGE_SQL = f"SELECT *, {LINEAGE} FROM invoices"

CONFORM_TYPES_SQL = """SELECT id, "Number", customer_id, status, total, issued_on, notes,
  CAST(to_json(tags) AS VARCHAR) AS tags, created_at, updated_at, currency FROM invoices"""

INCREMENTAL_EXTRACT_SQL = """WITH st AS (
  SELECT arg_max(last_value, seq) AS v, arg_max_null(last_value_column, seq) AS c FROM sync_runs
  WHERE source_alias = 'billing' AND source_schema = 'public' AND source_table = 'invoices' AND last_value IS NOT NULL)
SELECT i.* FROM invoices i, st
WHERE st.v IS NULL OR st.c IS DISTINCT FROM 'updated_at' OR i.updated_at > CAST(st.v || '+00' AS TIMESTAMPTZ)"""

HIGH_WATERMARK_SQL = f"""WITH {W}
SELECT 'updated_at' AS incremental_column,
  coalesce({WATERMARK_TEXT.format(x='max(i.updated_at)')}, any_value(w.w_text)) AS last_value
FROM w LEFT JOIN invoices i ON i.updated_at > w.w"""

EVOLVE_SCHEMA_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS currency FROM invoices_replica"

TYPE_FIT_VIOLATIONS_SQL = """SELECT id, 'total' AS column_name, CAST(total AS VARCHAR) AS value
FROM invoices WHERE abs(total) >= 10000000000"""

_DELTA_FIXED = f"d AS (SELECT * FROM invoices WHERE updated_at > {FIXED_W})"

UPSERT_SQL = f"""WITH {_DELTA_FIXED}
SELECT {REPLICA_COLS}, CAST(NULL AS VARCHAR) AS currency
FROM invoices_replica r WHERE r.id NOT IN (SELECT id FROM d)
UNION ALL
SELECT {SRC_AS_REPLICA}, r.legacy_code, s.created_at, s.updated_at, r._etl_synced_at, r._etl_source_alias,
  r._etl_source_schema, r._etl_source_table, s.currency
FROM d s LEFT JOIN invoices_replica r ON r.id = s.id"""

INSERT_MISSING_SQL = f"""WITH {_DELTA_FIXED}
SELECT id FROM invoices_replica
UNION ALL
SELECT DISTINCT id FROM d WHERE id NOT IN (SELECT id FROM invoices_replica)"""

PROPAGATE_DELETES_SQL = "SELECT * FROM invoices_replica WHERE id IN (SELECT id FROM invoices)"

_COUNTS = f"""WITH {W},
d AS (SELECT i.* FROM invoices i, w WHERE i.updated_at > w.w),
c AS (SELECT
  (SELECT count(*) FROM d) AS rows_loaded,
  (SELECT count(*) FROM d WHERE id IN (SELECT id FROM invoices_replica)) AS rows_updated,
  (SELECT count(*) FROM d WHERE id NOT IN (SELECT id FROM invoices_replica)) AS rows_inserted,
  (SELECT count(*) FROM invoices_replica WHERE id NOT IN (SELECT id FROM invoices)) AS rows_deleted,
  (SELECT count(*) FROM invoices_replica) AS replica_rows,
  (SELECT max(updated_at) FROM d) AS max_cursor,
  (SELECT w_text FROM w) AS previous)"""

LOAD_COUNTS_SQL = _COUNTS + " SELECT rows_loaded, rows_deleted FROM c"

SYNC_DELTA_BREAKDOWN_SQL = _COUNTS + f""" SELECT rows_loaded, rows_updated, rows_inserted, rows_deleted,
  replica_rows - rows_deleted + rows_inserted AS rows_final,
  coalesce({WATERMARK_TEXT.format(x='max_cursor')}, previous) AS new_watermark FROM c"""

STAGED_LOAD_SQL = f"""WITH {W}
SELECT i.id, 'upsert' AS action FROM invoices i, w WHERE i.updated_at > w.w
UNION ALL
SELECT id, 'delete' AS action FROM invoices_replica WHERE id NOT IN (SELECT id FROM invoices)"""

_DIFFS = """list_filter([
    CASE WHEN s.number IS DISTINCT FROM r.number THEN 'number' END,
    CASE WHEN s.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
    CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
    CASE WHEN s.total IS DISTINCT FROM r.total THEN 'total' END,
    CASE WHEN s.issued_on IS DISTINCT FROM r.issued_on THEN 'issued_on' END,
    CASE WHEN s.notes IS DISTINCT FROM r.notes THEN 'notes' END,
    CASE WHEN s.tags IS DISTINCT FROM r.tags THEN 'tags' END,
    CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
    CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL)"""

_SRC_TEXT = """src AS (SELECT id, "Number" AS number, customer_id, status, total, issued_on, notes,
  CAST(to_json(tags) AS VARCHAR) AS tags, created_at, updated_at FROM invoices)"""

RECONCILE_REPLICA_SQL = f"""WITH {_SRC_TEXT},
j AS (SELECT coalesce(s.id, r.id) AS id, s.id IS NOT NULL AS in_s, r.id IS NOT NULL AS in_r, {_DIFFS} AS diffs
      FROM src s FULL OUTER JOIN invoices_replica r ON s.id = r.id)
SELECT id, CASE WHEN NOT in_r THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'changed' END AS kind,
  CASE WHEN in_s AND in_r THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_r OR NOT in_s OR len(diffs) > 0"""

MISSED_CHANGES_SQL = f"""WITH {W}, {_SRC_TEXT},
c AS (SELECT s.*, r.id IS NOT NULL AS in_replica,
        (r.id IS NULL OR s.number IS DISTINCT FROM r.number OR s.customer_id IS DISTINCT FROM r.customer_id
         OR s.status IS DISTINCT FROM r.status OR s.total IS DISTINCT FROM r.total
         OR s.issued_on IS DISTINCT FROM r.issued_on OR s.notes IS DISTINCT FROM r.notes
         OR s.tags IS DISTINCT FROM r.tags OR s.updated_at IS DISTINCT FROM r.updated_at) AS differs
      FROM src s LEFT JOIN invoices_replica r ON r.id = s.id, w
      WHERE s.updated_at IS NULL OR s.updated_at <= w.w)
SELECT c.id, CASE WHEN c.updated_at IS NULL THEN 'null_cursor' WHEN c.updated_at = w.w THEN 'at_watermark'
  ELSE 'below_watermark' END AS reason, c.in_replica
FROM c, w WHERE c.differs"""

CREATE_REPLICA_SQL = """SELECT setting_key, setting_value, scope, TIMESTAMPTZ '2026-06-15 10:00:00+00' AS _etl_synced_at,
  'billing' AS _etl_source_alias, 'public' AS _etl_source_schema, 'app_settings' AS _etl_source_table
FROM app_settings WHERE setting_key = 'no.such.key'"""

WRITE_OVERWRITE_SQL = f"""SELECT {SRC_AS_REPLICA}, CAST(NULL AS VARCHAR) AS legacy_code, s.created_at, s.updated_at,
  {LINEAGE}, s.currency
FROM invoices s WHERE s.updated_at > {FIXED_W}"""

SYNC_INCREMENTAL_SQL = f"""WITH {W},
d AS (SELECT i.* FROM invoices i, w WHERE i.updated_at > w.w)
SELECT {REPLICA_COLS}, CAST(NULL AS VARCHAR) AS currency
FROM invoices_replica r WHERE r.id IN (SELECT id FROM invoices) AND r.id NOT IN (SELECT id FROM d)
UNION ALL
SELECT {SRC_AS_REPLICA}, r.legacy_code, s.created_at, s.updated_at, {LINEAGE}, s.currency
FROM d s LEFT JOIN invoices_replica r ON r.id = s.id"""

BOOTSTRAP_REPLICA_SQL = f"""SELECT id, "Number" AS number, customer_id, status, total, issued_on, notes,
  CAST(to_json(tags) AS VARCHAR) AS tags, created_at, updated_at, currency, {LINEAGE}
FROM invoices"""

SYNC_FULL_REFRESH_SQL = """SELECT setting_key, setting_value, scope, TIMESTAMPTZ '2026-06-15 10:00:00+00' AS _etl_synced_at,
  'billing' AS _etl_source_alias, 'public' AS _etl_source_schema, 'app_settings' AS _etl_source_table
FROM app_settings"""

SYNC_FULL_REFRESH_TYPED_SQL = f"""WITH bad AS (SELECT count(*) AS n FROM invoices WHERE abs(total) >= 10000000000)
SELECT r.*, CAST(NULL AS VARCHAR) AS currency FROM invoices_replica r, bad WHERE bad.n > 0
UNION ALL
SELECT {SRC_AS_REPLICA}, CAST(NULL AS VARCHAR) AS legacy_code, s.created_at, s.updated_at, {LINEAGE}, s.currency
FROM invoices s, bad WHERE bad.n = 0"""

LOG_RUNS_SQL = _COUNTS + f"""
SELECT 'billing' AS source_alias, 'public' AS source_schema, 'invoices' AS source_table,
  'manual_0a1b2c3d4e5f' AS run_id, 'billing_public_invoices' AS target_table, 'incremental' AS mode,
  'updated_at' AS incremental_column, coalesce({WATERMARK_TEXT.format(x='max_cursor')}, previous) AS last_value,
  'updated_at' AS last_value_column, 'ok' AS status, rows_loaded, rows_deleted, CAST(NULL AS VARCHAR) AS error_message
FROM c
UNION ALL
SELECT 'billing', 'public', 'app_settings', 'manual_0a1b2c3d4e5f', 'billing_public_app_settings', 'full_refresh',
  NULL, NULL, NULL, 'ok', (SELECT count(*) FROM app_settings), 0, NULL"""

_STREAM = f"""v AS (SELECT * FROM invoice_changes
      WHERE id IS NOT NULL AND updated_at IS NOT NULL AND (total IS NULL OR abs(total) < 10000000000)),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, landed_at DESC) AS k FROM v)
        WHERE k = 1),
j AS (SELECT r.*, s.id AS s_id, s."Number" AS s_number, s.customer_id AS s_customer_id, s.status AS s_status,
        s.total AS s_total, s.issued_on AS s_issued_on, s.notes AS s_notes, s.tags AS s_tags,
        s.created_at AS s_created_at, s.updated_at AS s_updated_at, s.currency AS s_currency, s.landed_at AS s_landed_at,
        s.id IS NOT NULL AND (r.id IS NULL OR r.updated_at IS NULL OR r.updated_at < s.updated_at) AS take
      FROM invoices_replica r FULL OUTER JOIN win s ON r.id = s.id),
final AS (SELECT
  CASE WHEN take THEN s_id ELSE id END AS id,
  CASE WHEN take THEN s_number ELSE number END AS number,
  CASE WHEN take THEN s_customer_id ELSE customer_id END AS customer_id,
  CASE WHEN take THEN s_status ELSE status END AS status,
  CASE WHEN take THEN CAST(s_total AS DECIMAL(12,2)) ELSE total END AS total,
  CASE WHEN take THEN s_issued_on ELSE issued_on END AS issued_on,
  CASE WHEN take THEN s_notes ELSE notes END AS notes,
  CASE WHEN take THEN CAST(to_json(s_tags) AS VARCHAR) ELSE tags END AS tags,
  legacy_code,
  CASE WHEN take THEN s_created_at ELSE created_at END AS created_at,
  CASE WHEN take THEN s_updated_at ELSE updated_at END AS updated_at,
  CASE WHEN take THEN s_landed_at ELSE _etl_synced_at END AS _etl_synced_at,
  CASE WHEN take THEN 'billing' ELSE _etl_source_alias END AS _etl_source_alias,
  CASE WHEN take THEN 'public' ELSE _etl_source_schema END AS _etl_source_schema,
  CASE WHEN take THEN 'invoices' ELSE _etl_source_table END AS _etl_source_table,
  CASE WHEN take THEN s_currency END AS currency
  FROM j)"""

SYNC_STREAM_SQL = f"WITH {_STREAM} SELECT * FROM final"

# The stream applied to the output of the sync, whichever ran first.
SYNC_DURING_STREAM_SQL = SYNC_STREAM_SQL.replace("FROM invoices_replica r FULL", f"FROM ({SYNC_INCREMENTAL_SQL}) r FULL").replace(
    "THEN s_currency END", "THEN s_currency ELSE currency END"
)

SYNC_STREAM_WITH_DELETES_SQL = f"""WITH {_STREAM}
SELECT * FROM final WHERE id IN (SELECT id FROM invoices UNION SELECT id FROM v0)""".replace(
    "WITH v AS", "WITH v0 AS (SELECT id FROM invoice_changes WHERE id IS NOT NULL AND updated_at IS NOT NULL),\nv AS", 1
)

REPAIR_REPLICA_SQL = f"""WITH rec AS ({RECONCILE_REPLICA_SQL}),
redo AS (SELECT * FROM invoices WHERE id IN (SELECT id FROM rec WHERE kind <> 'extra') AND (total IS NULL OR abs(total) < 10000000000))
SELECT {REPLICA_COLS}, CAST(NULL AS VARCHAR) AS currency
FROM invoices_replica r WHERE r.id NOT IN (SELECT id FROM redo) AND r.id NOT IN (SELECT id FROM rec WHERE kind = 'extra')
UNION ALL
SELECT {SRC_AS_REPLICA}, r.legacy_code, s.created_at, s.updated_at, {LINEAGE}, s.currency
FROM redo s LEFT JOIN invoices_replica r ON r.id = s.id"""

SQL = {
    "repair_replica": REPAIR_REPLICA_SQL,
    "scan_table": SCAN_TABLE_SQL,
    "scan_pushdown": SCAN_PUSHDOWN_SQL,
    "distinct_keys": DISTINCT_KEYS_SQL,
    "normalize_columns": NORMALIZE_COLUMNS_SQL,
    "add_lineage": ADD_LINEAGE_SQL,
    "conform_types": CONFORM_TYPES_SQL,
    "incremental_extract": INCREMENTAL_EXTRACT_SQL,
    "high_watermark": HIGH_WATERMARK_SQL,
    "evolve_schema": EVOLVE_SCHEMA_SQL,
    "type_fit_violations": TYPE_FIT_VIOLATIONS_SQL,
    "upsert": UPSERT_SQL,
    "insert_missing": INSERT_MISSING_SQL,
    "propagate_deletes": PROPAGATE_DELETES_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "sync_delta_breakdown": SYNC_DELTA_BREAKDOWN_SQL,
    "staged_load": STAGED_LOAD_SQL,
    "reconcile_replica": RECONCILE_REPLICA_SQL,
    "missed_changes": MISSED_CHANGES_SQL,
    "create_replica": CREATE_REPLICA_SQL,
    "write_overwrite": WRITE_OVERWRITE_SQL,
    "sync_incremental": SYNC_INCREMENTAL_SQL,
    "bootstrap_replica": BOOTSTRAP_REPLICA_SQL,
    "sync_full_refresh": SYNC_FULL_REFRESH_SQL,
    "sync_full_refresh_typed": SYNC_FULL_REFRESH_TYPED_SQL,
    "log_runs": LOG_RUNS_SQL,
    "sync_stream": SYNC_STREAM_SQL,
    "sync_during_stream": SYNC_DURING_STREAM_SQL,
    "sync_stream_with_deletes": SYNC_STREAM_WITH_DELETES_SQL,
}
