"""DuckDB SQL stating what the reports over all tables return.

Queries run over the stored tables registered as views under their names.
``_ROWS`` gives every table's source and replica rows as lists of names and
text values, the two typed tables included.
"""

from tidesync.plans.catalog_sql import _PLAN
from tidesync.plans.changefeed_sql import VALID

_TIME = """strftime({0}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({0}) % 1000000 = 0 THEN '' ELSE strftime({0}, '.%f') END"""
_UTC = lambda column: _TIME.format(f"timezone('UTC', {column})")

_INVOICE_COLUMNS = f"""{{'column_name': 'id', 'value': id::VARCHAR}}, {{'column_name': 'number', 'value': number}},
  {{'column_name': 'customer_id', 'value': customer_id::VARCHAR}}, {{'column_name': 'status', 'value': status}},
  {{'column_name': 'total', 'value': total::DECIMAL(14,2)::VARCHAR}}, {{'column_name': 'issued_on', 'value': issued_on::VARCHAR}},
  {{'column_name': 'notes', 'value': notes}}, {{'column_name': 'tags', 'value': tags}},
  {{'column_name': 'created_at', 'value': {_UTC("created_at")}}}, {{'column_name': 'updated_at', 'value': {_UTC("updated_at")}}}"""

_ROWS = f""",
wm AS (
  SELECT source_alias, source_schema AS table_schema, source_table AS table_name, arg_max({{'v': last_value, 'c': last_value_column}}, seq) AS w
  FROM sync_runs WHERE last_value IS NOT NULL GROUP BY ALL),
p AS (
  SELECT m.source_alias, m.table_schema, m.table_name, m.target_table, m.mode, m.merge_key,
    CASE WHEN m.mode = 'incremental' THEN m.cursor END AS inc,
    CASE WHEN c.data_type LIKE 'timestamp%' THEN 'time' WHEN c.data_type IN ('smallint', 'integer', 'bigint') THEN 'integer' ELSE 'text' END AS kind,
    CASE WHEN m.mode = 'incremental' AND w.w.c = m.cursor THEN w.w.v END AS last_value
  FROM manifest m LEFT JOIN wm w USING (source_alias, table_schema, table_name)
  LEFT JOIN cols c ON c.source_alias = m.source_alias AND c.table_schema = m.table_schema AND c.table_name = m.table_name AND c.column_name = m.cursor),
colliding AS (SELECT DISTINCT source_alias, table_schema, table_name FROM cols GROUP BY source_alias, table_schema, table_name, lower(column_name) HAVING count(*) > 1),
src AS (
  SELECT source_alias, table_schema, table_name, row_values FROM source_rows
  WHERE (source_alias, table_schema, table_name) NOT IN (('billing', 'public', 'invoices'), ('billing', 'public', 'app_settings'))
  UNION ALL SELECT 'billing', 'public', 'invoices', [{_INVOICE_COLUMNS}]
  FROM (SELECT * EXCLUDE (tags), to_json(tags)::VARCHAR AS tags FROM invoices)
  UNION ALL SELECT 'billing', 'public', 'app_settings', [{{'column_name': 'setting_key', 'value': setting_key}}, {{'column_name': 'setting_value', 'value': setting_value}}, {{'column_name': 'scope', 'value': scope}}]
  FROM app_settings),
rep AS (
  SELECT source_alias, table_schema, table_name, row_values FROM replica_rows
  WHERE (source_alias, table_schema, table_name) NOT IN (('billing', 'public', 'invoices'), ('billing', 'public', 'app_settings'))
  UNION ALL SELECT 'billing', 'public', 'invoices', [{_INVOICE_COLUMNS}] FROM invoices_replica),
s AS (
  SELECT p.*, row_values, list_transform(merge_key, lambda k: list_filter(row_values, lambda v: lower(v.column_name) = k)[1].value) AS key,
    list_filter(row_values, lambda v: v.column_name = inc)[1].value AS cur
  FROM src JOIN p USING (source_alias, table_schema, table_name)),
r AS (
  SELECT source_alias, table_schema, table_name, mode, row_values, list_transform(merge_key, lambda k: list_filter(row_values, lambda v: lower(v.column_name) = k)[1].value) AS key
  FROM rep JOIN p USING (source_alias, table_schema, table_name)),
o AS (
  SELECT *, CASE kind WHEN 'time' THEN epoch_us(TRY_CAST(cur AS TIMESTAMP))::HUGEINT WHEN 'integer' THEN TRY_CAST(cur AS HUGEINT) END AS num,
    CASE kind WHEN 'time' THEN epoch_us(TRY_CAST(last_value AS TIMESTAMP))::HUGEINT WHEN 'integer' THEN TRY_CAST(last_value AS HUGEINT) END AS last_num
  FROM s),
loaded AS (
  SELECT * FROM o WHERE mode = 'full_refresh' OR last_value IS NULL OR CASE WHEN kind = 'text' THEN cur > last_value ELSE num > last_num END)
"""

SYNC_SOURCES_SQL = _PLAN + _ROWS + """,
loads AS (
  SELECT source_alias, table_schema, table_name, count(*) AS n, CASE WHEN any_value(kind) = 'text' THEN max(cur) ELSE arg_max(cur, num) END AS newest,
    bool_or(mode = 'incremental' AND list_contains(list_transform(key, lambda k: k IS NULL), true)) OR (any_value(mode) = 'incremental' AND count(DISTINCT key) < count(*))
      OR bool_or(table_name = 'invoices' AND source_alias = 'billing' AND table_schema = 'public'
        AND abs(TRY_CAST(list_filter(row_values, lambda v: v.column_name = 'total')[1].value AS DECIMAL(14,2))) >= 10000000000) AS bad
  FROM loaded GROUP BY ALL),
gone AS (
  SELECT source_alias, table_schema, table_name, count(*) AS n FROM r
  WHERE mode = 'incremental' AND NOT EXISTS (SELECT 1 FROM s WHERE s.source_alias = r.source_alias AND s.table_schema = r.table_schema AND s.table_name = r.table_name AND s.key = r.key)
  GROUP BY ALL),
outcome AS (
  SELECT p.*, l.n AS loaded, l.newest, g.n AS deleted,
    coalesce(l.bad, false) OR c.table_name IS NOT NULL OR count(*) OVER (PARTITION BY p.target_table) > 1 AS failed
  FROM p LEFT JOIN loads l USING (source_alias, table_schema, table_name) LEFT JOIN gone g USING (source_alias, table_schema, table_name)
  LEFT JOIN colliding c USING (source_alias, table_schema, table_name))
SELECT source_alias, table_schema AS source_schema, table_name AS source_table, target_table, mode, inc AS incremental_column,
  CASE WHEN NOT failed AND mode = 'incremental' THEN coalesce(newest, last_value) END AS last_value,
  CASE WHEN failed THEN 'error' ELSE 'ok' END AS status,
  CASE WHEN failed THEN 0 ELSE coalesce(loaded, 0) END AS rows_loaded, CASE WHEN failed THEN 0 ELSE coalesce(deleted, 0) END AS rows_deleted
FROM outcome"""

WATERMARK_LAG_SQL = _PLAN + _ROWS + """,
n AS (
  SELECT source_alias, table_schema, table_name, CASE WHEN any_value(kind) = 'text' THEN max(cur) ELSE arg_max(cur, num) END AS newest,
    max(num) AS num, any_value(last_num) AS last_num FROM o GROUP BY ALL),
pending AS (SELECT source_alias, table_schema, table_name, count(*) AS n FROM loaded GROUP BY ALL)
SELECT p.source_alias, p.table_schema, p.table_name, p.inc AS incremental_column, p.last_value, n.newest AS newest_value,
  CASE WHEN p.kind = 'time' AND n.num IS NOT NULL AND n.last_num IS NOT NULL THEN greatest((n.num - n.last_num) / 1e6, 0)::DOUBLE END AS lag_seconds,
  coalesce(pending.n, 0) AS pending_rows
FROM p LEFT JOIN n USING (source_alias, table_schema, table_name) LEFT JOIN pending USING (source_alias, table_schema, table_name)
WHERE p.mode = 'incremental'"""

INFER_KEYS_SQL = _PLAN + """,
v AS (
  SELECT r.source_alias, r.table_schema, r.table_name, r.row_id, unnest(r.row_values, recursive := true)
  FROM source_rows r JOIN manifest m USING (source_alias, table_schema, table_name) WHERE len(m.merge_key) = 0)
SELECT source_alias, table_schema, table_name, column_name, count(*) AS row_count FROM v
GROUP BY ALL HAVING count(*) = count(DISTINCT value)"""

VERIFY_REPLICAS_SQL = _PLAN + _ROWS + """,
sn AS (SELECT source_alias, table_schema, table_name, list_distinct(flatten(list(list_transform(row_values, lambda v: lower(v.column_name))))) AS names FROM s GROUP BY ALL),
rn AS (SELECT source_alias, table_schema, table_name, list_distinct(flatten(list(list_transform(row_values, lambda v: lower(v.column_name))))) AS names FROM r GROUP BY ALL),
shared AS (SELECT source_alias, table_schema, table_name, list_sort(list_intersect(sn.names, coalesce(rn.names, sn.names))) AS names FROM sn LEFT JOIN rn USING (source_alias, table_schema, table_name)),
both_sides AS (
  SELECT source_alias, table_schema, table_name, 1 AS side, key, row_values FROM s
  UNION ALL SELECT source_alias, table_schema, table_name, 2, key, row_values FROM r),
cut AS (
  SELECT b.* EXCLUDE (row_values), list_transform(coalesce(names, []), lambda n: list_filter(row_values, lambda v: lower(v.column_name) = n)[1].value) AS vals
  FROM both_sides b LEFT JOIN shared USING (source_alias, table_schema, table_name)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY source_alias, table_schema, table_name, side, vals) AS copy FROM cut),
alone AS (
  SELECT * FROM numbered a WHERE NOT EXISTS (SELECT 1 FROM numbered b WHERE b.source_alias = a.source_alias AND b.table_schema = a.table_schema
    AND b.table_name = a.table_name AND b.side <> a.side AND b.vals IS NOT DISTINCT FROM a.vals AND b.copy = a.copy)),
changed AS (
  SELECT source_alias, table_schema, table_name, count(*) AS n FROM (
    SELECT source_alias, table_schema, table_name, key FROM alone WHERE len(key) > 0 AND len(list_filter(key, lambda k: k IS NULL)) = 0
    GROUP BY ALL HAVING count(DISTINCT side) = 2) GROUP BY ALL)
SELECT p.source_alias, p.table_schema, p.table_name,
  (SELECT count(*) FROM s WHERE s.source_alias = p.source_alias AND s.table_schema = p.table_schema AND s.table_name = p.table_name) AS source_count,
  (SELECT count(*) FROM r WHERE r.source_alias = p.source_alias AND r.table_schema = p.table_schema AND r.table_name = p.table_name) AS replica_count,
  (SELECT count(*) FROM alone a WHERE side = 1 AND a.source_alias = p.source_alias AND a.table_schema = p.table_schema AND a.table_name = p.table_name) AS only_source,
  (SELECT count(*) FROM alone a WHERE side = 2 AND a.source_alias = p.source_alias AND a.table_schema = p.table_schema AND a.table_name = p.table_name) AS only_replica,
  coalesce(c.n, 0) AS changed
FROM p LEFT JOIN changed c USING (source_alias, table_schema, table_name)
WHERE (p.source_alias, p.table_schema, p.table_name) NOT IN (SELECT (source_alias, table_schema, table_name) FROM colliding)"""

_LATER = _PLAN.replace("src_tables)", "src_tables_later)").replace("FROM src_columns c", "FROM src_columns_later c")
CATALOG_CHANGES_SQL = f"""WITH a AS ({_PLAN} SELECT source_alias, table_schema, table_name FROM discovered),
b AS ({_LATER} SELECT source_alias, table_schema, table_name FROM discovered),
x AS (SELECT DISTINCT source_alias, table_schema, table_name, lower(column_name) AS column_name FROM src_columns
  JOIN a USING (source_alias, table_schema, table_name) JOIN b USING (source_alias, table_schema, table_name)),
y AS (SELECT DISTINCT source_alias, table_schema, table_name, lower(column_name) AS column_name FROM src_columns_later
  JOIN a USING (source_alias, table_schema, table_name) JOIN b USING (source_alias, table_schema, table_name))
SELECT *, NULL::VARCHAR AS column_name, 'disappeared' AS change FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT *, NULL, 'appeared' FROM (FROM b EXCEPT FROM a)
UNION ALL SELECT *, 'disappeared' FROM (FROM x EXCEPT FROM y)
UNION ALL SELECT *, 'appeared' FROM (FROM y EXCEPT FROM x)"""

ORPHANED_REPLICAS_SQL = _PLAN + """,
last_run AS (
  SELECT source_alias, source_schema, source_table, arg_max(target_table, seq) AS target_table, arg_max(location, seq) FILTER (WHERE location IS NOT NULL) AS location
  FROM sync_runs GROUP BY ALL)
SELECT l.*, CASE
    WHEN l.source_alias NOT IN (SELECT lower(source_alias) FROM source_config WHERE active) THEN 'source'
    WHEN (l.source_alias, l.source_schema) NOT IN (SELECT (source_alias, table_schema) FROM active) THEN 'schema'
    WHEN (l.source_alias, l.source_schema, l.source_table) NOT IN (SELECT (source_alias, table_schema, table_name) FROM src_tables WHERE table_type = 'BASE TABLE') THEN 'table'
    ELSE 'excluded' END AS reason
FROM last_run l
WHERE location IS NOT NULL AND (l.source_alias, l.source_schema, l.source_table) NOT IN (SELECT (source_alias, table_schema, table_name) FROM discovered)"""

INVOICE_HISTORY_SQL = f"""WITH v AS (
  SELECT id, number, customer_id, status, total::DECIMAL(14,2) AS total, issued_on, notes, tags, created_at, NULL::VARCHAR AS currency, updated_at, NULL AS landed_at, 0 AS rank
  FROM invoices_replica
  UNION ALL SELECT id, "Number", customer_id, status, total, issued_on, notes, to_json(tags)::VARCHAR, created_at, currency, updated_at, landed_at, 1
  FROM invoice_changes WHERE {VALID}),
one AS (SELECT DISTINCT ON (id, updated_at) * FROM v ORDER BY id, updated_at, rank DESC, landed_at DESC)
SELECT * EXCLUDE (updated_at, landed_at, rank), updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS valid_to
FROM one"""

PROFILE_COLUMNS_SQL = f"""WITH r AS (
  SELECT source_alias, table_schema, table_name, row_values FROM replica_rows
  UNION ALL SELECT 'billing', 'public', 'invoices', list_filter([{_INVOICE_COLUMNS}, {{'column_name': 'legacy_code', 'value': legacy_code}}], lambda v: true)
  FROM invoices_replica),
n AS (SELECT source_alias, table_schema, table_name, count(*) AS row_count FROM r GROUP BY ALL),
v AS (SELECT source_alias, table_schema, table_name, unnest(row_values, recursive := true) FROM r),
c AS (
  SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(value AS DECIMAL(38,10)) END AS num
  FROM (SELECT source_alias, table_schema, table_name, column_name, value, count(*) AS k FROM v GROUP BY ALL)),
f AS (
  SELECT source_alias, table_schema, table_name, column_name, coalesce(sum(k) FILTER (WHERE value IS NOT NULL), 0) AS filled, count(value) AS distinct_count,
    first(value ORDER BY k DESC, value) FILTER (WHERE value IS NOT NULL) AS top_value, coalesce(max(k) FILTER (WHERE value IS NOT NULL), 0) AS top_count,
    min(value) AS lo, max(value) AS hi, count(value) > 0 AND count(value) = count(num) AS numbers,
    first(value ORDER BY num, value) FILTER (WHERE num IS NOT NULL) AS num_lo, first(value ORDER BY num DESC, value) FILTER (WHERE num IS NOT NULL) AS num_hi
  FROM c GROUP BY ALL)
SELECT f.source_alias, f.table_schema, f.table_name, column_name, row_count, (row_count - filled)::BIGINT AS null_count, distinct_count, top_value, top_count,
  CASE WHEN numbers THEN num_lo ELSE lo END AS min_value, CASE WHEN numbers THEN num_hi ELSE hi END AS max_value
FROM f JOIN n USING (source_alias, table_schema, table_name)"""

SQL = {
    "sync_sources": SYNC_SOURCES_SQL,
    "watermark_lag": WATERMARK_LAG_SQL,
    "infer_keys": INFER_KEYS_SQL,
    "verify_replicas": VERIFY_REPLICAS_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "catalog_changes": CATALOG_CHANGES_SQL,
    "orphaned_replicas": ORPHANED_REPLICAS_SQL,
    "invoice_history": INVOICE_HISTORY_SQL,
}
