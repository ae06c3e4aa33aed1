"""DuckDB SQL stating what each catalog report returns.

Queries run over the stored tables registered as views under their names.
``_PLAN`` states discovery, cursor and key choice once; each report selects
from it. Exclusions are the deployment's list (see catalog_reports).
"""

_PLAN = r"""WITH active AS (
  SELECT DISTINCT lower(source_alias) AS source_alias, unnest(schemas) AS table_schema
  FROM source_config WHERE active),
tabs AS (
  SELECT DISTINCT ON (source_alias, table_schema, table_name) source_alias, table_schema, table_name, table_type
  FROM src_tables),
scoped AS (
  SELECT t.*,
    (lower(t.table_schema || '.' || t.table_name) IN ('public.audit_log', 'finance.budget_lines')
     OR lower(t.source_alias || '.' || t.table_schema || '.' || t.table_name) IN ('crm.public.sessions')) AS excluded
  FROM tabs t
  WHERE EXISTS (SELECT 1 FROM active a WHERE a.source_alias = t.source_alias AND a.table_schema = t.table_schema)),
discovered AS (
  SELECT source_alias, table_schema, table_name FROM scoped WHERE table_type = 'BASE TABLE' AND NOT excluded),
cols AS (
  SELECT DISTINCT ON (c.source_alias, c.table_schema, c.table_name, c.column_name) c.*
  FROM src_columns c JOIN discovered d USING (source_alias, table_schema, table_name)),
cand(rank, name) AS (VALUES (1, 'updated_at'), (2, 'modified_at'), (3, 'fecha_modificacion'), (4, 'created_at'), (5, 'id')),
cursors AS (
  SELECT source_alias, table_schema, table_name,
    arg_min(column_name, rank * 1000000 - ordinal_position) AS incremental_column
  FROM cols JOIN cand ON lower(cols.column_name) = cand.name
  GROUP BY source_alias, table_schema, table_name),
nn_cols AS (
  SELECT source_alias, table_schema, table_name, list(lower(column_name)) AS nn
  FROM cols WHERE is_nullable = 'NO' GROUP BY source_alias, table_schema, table_name),
cons AS (
  SELECT DISTINCT ON (source_alias, table_schema, table_name, constraint_name)
    source_alias, table_schema, table_name, constraint_name, constraint_type
  FROM src_constraints WHERE constraint_type IN ('PRIMARY KEY', 'UNIQUE')),
kcols AS (
  SELECT DISTINCT ON (source_alias, table_schema, table_name, constraint_name, column_name) * FROM src_key_columns),
keyed AS (
  SELECT c.source_alias, c.table_schema, c.table_name, c.constraint_name, c.constraint_type,
    list(k.column_name ORDER BY k.ordinal_position) AS cols
  FROM cons c
  JOIN kcols k USING (source_alias, table_schema, table_name, constraint_name)
  JOIN discovered d USING (source_alias, table_schema, table_name)
  GROUP BY c.source_alias, c.table_schema, c.table_name, c.constraint_name, c.constraint_type),
pk AS (
  SELECT source_alias, table_schema, table_name, max(cols) AS pk
  FROM keyed WHERE constraint_type = 'PRIMARY KEY' GROUP BY source_alias, table_schema, table_name),
uniq AS (
  SELECT source_alias, table_schema, table_name, list(cols ORDER BY constraint_name) AS unique_keys
  FROM keyed WHERE constraint_type = 'UNIQUE' GROUP BY source_alias, table_schema, table_name),
safe AS (
  SELECT k.source_alias, k.table_schema, k.table_name, k.cols
  FROM keyed k LEFT JOIN nn_cols n USING (source_alias, table_schema, table_name)
  WHERE k.constraint_type = 'UNIQUE' AND len(k.cols) > 0
    AND list_bool_and(list_transform(k.cols, lambda x: list_contains(coalesce(n.nn, []), lower(x))))),
best AS (
  SELECT source_alias, table_schema, table_name, list(cols ORDER BY len(cols), cols)[1] AS cols
  FROM safe GROUP BY source_alias, table_schema, table_name),
plan AS (
  SELECT d.source_alias, d.table_schema, d.table_name,
    regexp_replace(lower(d.source_alias), '[^\p{L}\p{N}]', '_', 'g') || '_' ||
    regexp_replace(lower(d.table_schema), '[^\p{L}\p{N}]', '_', 'g') || '_' ||
    regexp_replace(lower(d.table_name), '[^\p{L}\p{N}]', '_', 'g') AS target_table,
    c.incremental_column AS cursor,
    list_transform(coalesce(pk.pk, best.cols, []::VARCHAR[]), lambda x: lower(x)) AS merge_key,
    coalesce(pk.pk, []::VARCHAR[]) AS primary_key,
    coalesce(u.unique_keys, []::VARCHAR[][]) AS unique_keys,
    coalesce(n.nn, []::VARCHAR[]) AS nn
  FROM discovered d
  LEFT JOIN cursors c USING (source_alias, table_schema, table_name)
  LEFT JOIN pk USING (source_alias, table_schema, table_name)
  LEFT JOIN best USING (source_alias, table_schema, table_name)
  LEFT JOIN uniq u USING (source_alias, table_schema, table_name)
  LEFT JOIN nn_cols n USING (source_alias, table_schema, table_name)),
manifest AS (
  SELECT *, CASE WHEN cursor IS NOT NULL AND len(merge_key) > 0 THEN 'incremental' ELSE 'full_refresh' END AS mode
  FROM plan)
"""

DISCOVER_TABLES_SQL = _PLAN + "SELECT source_alias, table_schema, table_name FROM discovered"

DESCRIBE_COLUMNS_SQL = _PLAN + """SELECT d.source_alias, d.table_schema, d.table_name,
  coalesce(list({'ordinal_position': c.ordinal_position, 'column_name': c.column_name,
                 'data_type': c.data_type, 'nullable': c.is_nullable = 'YES'} ORDER BY c.ordinal_position)
           FILTER (WHERE c.column_name IS NOT NULL), []) AS columns,
  coalesce(list(c.column_name ORDER BY c.ordinal_position) FILTER (WHERE c.is_nullable = 'NO'), []::VARCHAR[]) AS not_null
FROM discovered d LEFT JOIN cols c USING (source_alias, table_schema, table_name)
GROUP BY d.source_alias, d.table_schema, d.table_name"""

DISCOVER_KEYS_SQL = _PLAN + "SELECT source_alias, table_schema, table_name, primary_key, unique_keys FROM plan"

PICK_CURSOR_SQL = _PLAN + "SELECT source_alias, table_schema, table_name, cursor AS incremental_column FROM plan"

PICK_KEY_SQL = _PLAN + "SELECT source_alias, table_schema, table_name, merge_key FROM plan"

SYNC_MANIFEST_SQL = _PLAN + """SELECT source_alias, table_schema, table_name, target_table, mode,
  CASE WHEN mode = 'incremental' THEN cursor END AS incremental_column, merge_key
FROM manifest"""

TARGET_NAME_COLLISIONS_SQL = _PLAN + """SELECT target_table,
  list(source_alias || '.' || table_schema || '.' || table_name ORDER BY source_alias || '.' || table_schema || '.' || table_name) AS tables,
  count(*) AS n
FROM plan GROUP BY target_table HAVING count(*) >= 2"""

COLUMN_CASE_COLLISIONS_SQL = _PLAN + """SELECT source_alias, table_schema, table_name, lower(column_name) AS column_key,
  list(column_name ORDER BY column_name) AS names
FROM cols GROUP BY source_alias, table_schema, table_name, lower(column_name) HAVING count(*) >= 2"""

FULL_REFRESH_REASONS_SQL = _PLAN + """SELECT source_alias, table_schema, table_name,
  CASE WHEN cursor IS NULL THEN 'no_cursor' ELSE 'no_safe_key' END AS reason,
  cursor AS dropped_cursor,
  coalesce(list_bool_or(list_transform(unique_keys,
      lambda k: NOT list_bool_and(list_transform(k, lambda c: list_contains(nn, lower(c)))))), false) AS unsafe_unique
FROM manifest WHERE mode = 'full_refresh'"""

CATALOG_SUMMARY_SQL = _PLAN + """, src AS (SELECT DISTINCT lower(source_alias) AS source_alias FROM source_config WHERE active),
v AS (SELECT source_alias, count(*) FILTER (WHERE table_type = 'VIEW') AS views,
        count(*) FILTER (WHERE table_type = 'BASE TABLE' AND excluded) AS excluded
      FROM scoped GROUP BY source_alias),
p AS (SELECT source_alias, count(*) AS tables,
        count(*) FILTER (WHERE mode = 'incremental') AS incremental,
        count(*) FILTER (WHERE mode = 'full_refresh') AS full_refresh,
        count(*) FILTER (WHERE cursor IS NULL) AS no_cursor,
        count(*) FILTER (WHERE len(merge_key) = 0) AS no_key
      FROM manifest GROUP BY source_alias)
SELECT s.source_alias, coalesce(p.tables, 0)::BIGINT AS tables, coalesce(v.views, 0)::BIGINT AS views,
  coalesce(v.excluded, 0)::BIGINT AS excluded, coalesce(p.incremental, 0)::BIGINT AS incremental,
  coalesce(p.full_refresh, 0)::BIGINT AS full_refresh, coalesce(p.no_cursor, 0)::BIGINT AS no_cursor,
  coalesce(p.no_key, 0)::BIGINT AS no_key
FROM src s LEFT JOIN v USING (source_alias) LEFT JOIN p USING (source_alias)"""

LOOKUP_STATE_SQL = _PLAN + """, runs AS (SELECT DISTINCT ON (seq) * FROM sync_runs),
state AS (SELECT source_alias, source_schema, source_table,
    arg_max_null(mode, seq) AS state_mode,
    arg_max_null(incremental_column, seq) AS state_incremental_column,
    arg_max(last_value, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value,
    arg_max_null(last_value_column, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value_column,
    arg_max_null(status, seq) AS last_status
  FROM runs GROUP BY source_alias, source_schema, source_table)
SELECT m.source_alias, m.table_schema, m.table_name, s.state_mode, s.state_incremental_column,
  s.last_value, s.last_value_column, s.last_status
FROM manifest m LEFT JOIN state s
  ON s.source_alias = m.source_alias AND s.source_schema = m.table_schema AND s.source_table = m.table_name"""

PLAN_DRIFT_SQL = _PLAN + """, runs AS (SELECT DISTINCT ON (seq) * FROM sync_runs),
state AS (SELECT source_alias, source_schema, source_table,
    arg_max_null(mode, seq) AS state_mode, arg_max_null(incremental_column, seq) AS state_cursor,
    arg_max_null(last_value_column, seq) FILTER (WHERE last_value IS NOT NULL) AS last_value_column
  FROM runs GROUP BY source_alias, source_schema, source_table),
m AS (SELECT source_alias, table_schema, table_name, mode,
        CASE WHEN mode = 'incremental' THEN cursor END AS planned_cursor FROM manifest)
SELECT m.source_alias, m.table_schema, m.table_name, m.mode AS planned_mode, s.state_mode, m.planned_cursor,
  s.state_cursor, (m.mode = 'incremental' AND m.planned_cursor IS DISTINCT FROM s.last_value_column) AS forces_reread
FROM m JOIN state s ON s.source_alias = m.source_alias AND s.source_schema = m.table_schema AND s.source_table = m.table_name
WHERE m.mode IS DISTINCT FROM s.state_mode OR m.planned_cursor IS DISTINCT FROM s.state_cursor"""

SQL = {
    "plan_drift": PLAN_DRIFT_SQL,
    "discover_tables": DISCOVER_TABLES_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "discover_keys": DISCOVER_KEYS_SQL,
    "pick_cursor": PICK_CURSOR_SQL,
    "pick_key": PICK_KEY_SQL,
    "sync_manifest": SYNC_MANIFEST_SQL,
    "target_name_collisions": TARGET_NAME_COLLISIONS_SQL,
    "column_case_collisions": COLUMN_CASE_COLLISIONS_SQL,
    "full_refresh_reasons": FULL_REFRESH_REASONS_SQL,
    "catalog_summary": CATALOG_SUMMARY_SQL,
    "lookup_state": LOOKUP_STATE_SQL,
}
