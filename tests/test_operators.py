"""Operators on small rows built here, including NULLs, repeats and odd names."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.watermark import cursor_text, watermark_less
from tidesync.operators import catalog as cat
from tidesync.operators import transform as tr

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_integer_watermark_compares_as_number(spark):
    df = spark.createDataFrame([(9,), (10,), (11,), (None,)], "id bigint")
    got = rows(tr.incremental_extract(df, "id", "9"), "id")
    assert got == [(10,), (11,)]


def test_text_watermark_with_quote_is_a_value_not_sql(spark):
    df = spark.createDataFrame([("o'b",), ("o'c",), ("a",)], "code string")
    assert rows(tr.incremental_extract(df, "code", "o'b")) == [("o'c",)]


def test_timestamp_watermark_is_strict_and_skips_null(spark):
    df = spark.createDataFrame(
        [(1, ts("2026-06-01 00:00:00")), (2, ts("2026-06-01 00:00:00.000001")), (3, None)], "id bigint, u timestamp"
    )
    assert rows(tr.incremental_extract(df, "u", "2026-06-01 00:00:00"), "id") == [(2, ts("2026-06-01 00:00:00.000001").replace(tzinfo=None))]
    assert len(rows(tr.incremental_extract(df, "u", None))) == 3


def test_capped_extract_keeps_null_cursors_only_on_first_load(spark):
    df = spark.createDataFrame([(1,), (5,), (9,), (None,)], "v bigint")
    assert sorted(r[0] for r in tr.incremental_extract(df, "v", "1", "5").collect()) == [5]
    got = [r[0] for r in tr.incremental_extract(df, "v", None, "5").collect()]
    assert sorted(x for x in got if x is not None) == [1, 5] and None in got


def test_watermark_text_drops_zero_micros(spark):
    df = spark.createDataFrame([(ts("2026-06-01 10:00:00"),), (ts("2026-06-01 10:00:00.5"),)], "u timestamp")
    got = [r[0] for r in df.select(cursor_text(F.col("u"), T.TimestampType())).collect()]
    assert sorted(got) == ["2026-06-01 10:00:00", "2026-06-01 10:00:00.500000"]


def test_high_watermark_keeps_previous_on_empty_or_null_delta(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, u timestamp")
    assert tr.high_watermark(df, "u", "2026-01-01 00:00:00").collect()[0]["last_value"] == "2026-01-01 00:00:00"
    empty = df.where(F.lit(False))
    assert tr.high_watermark(empty, "u", "prev").collect()[0]["last_value"] == "prev"


def test_watermark_less_types(spark):
    df = spark.createDataFrame(
        [("9", "10"), ("10", "9"), ("2026-06-01 00:00:00", "2026-06-01 00:00:00.1"), ("x", "y"), ("12", "2026-06-01 00:00:00")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(watermark_less(F.col("a"), F.col("b"))).collect()]
    assert got == [True, False, True, None, None]


def test_normalize_rejects_case_collisions_and_keeps_dots(spark):
    df = spark.createDataFrame([(1, 2)], "`A.b` int, c int")
    assert tr.normalize_columns(df).columns == ["a.b", "c"]
    clash = spark.createDataFrame([(1, 2)], "Score int, score int")
    with pytest.raises(tr.CaseCollisionError):
        tr.normalize_columns(clash)


def test_add_lineage_overwrites_same_named_column(spark):
    df = spark.createDataFrame([(1, "x")], "id int, _etl_source_alias string")
    out = tr.add_lineage(df, "db1", "Esquema", "Tabla", ts("2026-06-15 10:00:00")).collect()[0]
    assert out["_etl_source_alias"] == "db1" and out["_etl_source_schema"] == "Esquema"
    assert out["_etl_source_table"] == "Tabla"


def test_conform_types_json_text(spark):
    # Made-up tag values for the test, including a quote, non-ASCII text and an empty array.
    df = spark.createDataFrame([(1, ["a\"b", "é", "a"]), (2, []), (3, None)], "id int, tags array<string>")
    got = rows(tr.conform_types(df), "id")
    assert got == [(1, '["a\\"b","é","a"]'), (2, "[]"), (3, None)]
    assert dict(tr.conform_types(df).dtypes)["tags"] == "string"


def test_evolve_schema_appends_new_columns_and_keeps_types(spark):
    target = spark.createDataFrame([(1, decimal.Decimal("1.00"), "old")], "id bigint, total decimal(12,2), legacy string")
    batch = T.StructType(
        [T.StructField("ID", T.LongType()), T.StructField("total", T.DecimalType(14, 2)), T.StructField("Currency", T.StringType())]
    )
    out = tr.evolve_schema(target, batch)
    assert out.columns == ["id", "total", "legacy", "currency"]
    assert dict(out.dtypes)["total"] == "decimal(12,2)"
    assert out.collect()[0]["currency"] is None


def test_type_fit_violations(spark):
    df = spark.createDataFrame(
        [(1, decimal.Decimal("12345678901.25")), (2, decimal.Decimal("-5.00")), (3, None)], "id bigint, total decimal(14,2)"
    )
    replica = T.StructType([T.StructField("id", T.LongType()), T.StructField("total", T.DecimalType(12, 2))])
    assert rows(tr.type_fit_violations(df, replica, ["id"])) == [(1, "total", "12345678901.25")]


# Catalog scenarios: a made-up catalog with the cases discovery must handle.
CONFIG = [("DB1", ["esquema1", "Público"], True), ("old", ["x"], False)]
TABLES = [
    ("db1", "esquema1", "clientes", "BASE TABLE"),
    ("db1", "esquema1", "clientes", "BASE TABLE"),
    ("db1", "esquema1", "v_clientes", "VIEW"),
    ("db1", "esquema1", "audit_log", "BASE TABLE"),
    ("db1", "Público", "Zonas", "BASE TABLE"),
    ("db1", "público", "ignored", "BASE TABLE"),
    ("db1", "esquema1", "a_b", "BASE TABLE"),
    ("old", "x", "t", "BASE TABLE"),
]
COLUMNS = [
    ("db1", "esquema1", "clientes", "id", 1, "integer", "NO"),
    ("db1", "esquema1", "clientes", "Updated_At", 2, "timestamp", "YES"),
    ("db1", "esquema1", "clientes", "created_at", 3, "timestamp", "YES"),
    ("db1", "Público", "Zonas", "Zone", 1, "text", "NO"),
    ("db1", "Público", "Zonas", "slot", 2, "text", "NO"),
    ("db1", "Público", "Zonas", "aisle", 3, "text", "NO"),
    ("db1", "Público", "Zonas", "ID", 4, "integer", "YES"),
    ("db1", "Público", "Zonas", "id", 5, "integer", "YES"),
    ("db1", "esquema1", "a_b", "name", 1, "text", "YES"),
]
CONSTRAINTS = [
    ("db1", "esquema1", "clientes", "clientes_pkey", "PRIMARY KEY"),
    ("db1", "Público", "Zonas", "u_b", "UNIQUE"),
    ("db1", "Público", "Zonas", "u_a", "UNIQUE"),
    ("db1", "Público", "Zonas", "u_null", "UNIQUE"),
    ("db1", "Público", "Zonas", "2200_1_1_not_null", "CHECK"),
]
KEY_COLUMNS = [
    ("db1", "esquema1", "clientes", "clientes_pkey", "id", 1),
    ("db1", "Público", "Zonas", "u_b", "aisle", 1),
    ("db1", "Público", "Zonas", "u_b", "slot", 2),
    ("db1", "Público", "Zonas", "u_a", "slot", 2),
    ("db1", "Público", "Zonas", "u_a", "Zone", 1),
    ("db1", "Público", "Zonas", "u_null", "ID", 1),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return dict(
        config=spark.createDataFrame(CONFIG, "source_alias string, schemas array<string>, active boolean"),
        tables=spark.createDataFrame(TABLES, "source_alias string, table_schema string, table_name string, table_type string"),
        columns=spark.createDataFrame(
            COLUMNS,
            "source_alias string, table_schema string, table_name string, column_name string, "
            "ordinal_position int, data_type string, is_nullable string",
        ),
        constraints=spark.createDataFrame(
            CONSTRAINTS, "source_alias string, table_schema string, table_name string, constraint_name string, constraint_type string"
        ),
        key_columns=spark.createDataFrame(
            KEY_COLUMNS,
            "source_alias string, table_schema string, table_name string, constraint_name string, column_name string, ordinal_position int",
        ),
    )


def test_discover_tables(catalog):
    found = cat.discover_tables(catalog["config"], catalog["tables"], ["ESQUEMA1.Audit_Log"])
    assert rows(found, "table_name") == [
        ("db1", "Público", "Zonas"),
        ("db1", "esquema1", "a_b"),
        ("db1", "esquema1", "clientes"),
    ]
    only = cat.discover_tables(catalog["config"], catalog["tables"], ["db1.esquema1.a_b"], schema="esquema1")
    assert sorted(r["table_name"] for r in only.collect()) == ["audit_log", "clientes"]


def test_manifest_cursor_key_and_names(catalog):
    found = cat.discover_tables(catalog["config"], catalog["tables"])
    man = {r["table_name"]: r for r in cat.sync_manifest(found, catalog["columns"], catalog["constraints"], catalog["key_columns"]).collect()}
    assert man["clientes"]["mode"] == "incremental"
    assert man["clientes"]["incremental_column"] == "Updated_At"
    assert man["clientes"]["merge_key"] == ["id"]
    # Two equal-length safe UNIQUE keys: ['Zone','slot'] beats ['aisle','slot'] in code-point order.
    assert man["Zonas"]["merge_key"] == ["zone", "slot"]
    assert man["Zonas"]["incremental_column"] == "id"
    assert man["Zonas"]["target_table"] == "db1_público_zonas"
    assert man["a_b"]["mode"] == "full_refresh" and man["a_b"]["merge_key"] == []
    planned = cat.plan_modes(cat.table_profile(found, catalog["columns"], catalog["constraints"], catalog["key_columns"]), fallback=False)
    assert {r["table_name"]: r["mode"] for r in planned.collect()}["a_b"] == "error"


def test_target_name_collisions(spark):
    found = spark.createDataFrame(
        [("erp", "sales", "eu_x1"), ("erp", "sales_eu", "x1"), ("erp", "sales", "other")],
        "source_alias string, table_schema string, table_name string",
    )
    got = cat.target_name_collisions(found).collect()
    assert [(r["target_table"], r["tables"], r["n"]) for r in got] == [
        ("erp_sales_eu_x1", ["erp.sales.eu_x1", "erp.sales_eu.x1"], 2)
    ]


def test_change_duplicates_and_redeliveries_are_exact(spark):
    from tidesync.operators.changes import change_duplicates, redelivered_changes

    schema = "id bigint, Number string, tags array<string>, updated_at timestamp, landed_at timestamp, batch_id bigint"
    u, l1, l2 = ts("2026-06-15 10:00:00"), ts("2026-06-15 10:01:00"), ts("2026-06-15 11:00:00")
    feed = spark.createDataFrame(
        [
            (1, "A", ["x", "y"], u, l1, 1),
            (1, "A", ["x", "y"], u, l1, 1),  # an exact repeat
            (1, "A", ["y", "x"], u, l1, 1),  # same elements, other order
            (1, None, ["x", "y"], u, l1, 1),  # NULL where the others have a value
            (1, "A", ["x", "y"], u, l2, 2),  # the same image landing again
            (None, None, None, None, l1, 1),
            (None, None, None, None, l1, 1),  # repeated rows of NULLs
        ],
        schema,
    )
    dups = sorted((r["id"], r["batch_id"], r["copies"]) for r in change_duplicates(feed).collect() if r["id"] is not None)
    assert dups == [(1, 1, 2)]
    assert change_duplicates(feed).where("id IS NULL").collect()[0]["copies"] == 2
    again = [(r["id"], r["first_batch"], r["last_batch"], r["batches"]) for r in redelivered_changes(feed).collect()]
    assert again == [(1, 1, 2, 2)]
