"""Replica sinks on small tables built here."""

from __future__ import annotations

from tidesync.sources import sinks


def test_create_replica_keeps_schema_when_empty_and_leaves_existing(spark, scratch):
    path = f"{scratch}/r"
    empty = spark.createDataFrame([], "k string, v string")
    sinks.create_replica(empty, path)
    assert spark.read.parquet(path).columns == ["k", "v"]
    assert spark.read.parquet(path).count() == 0
    sinks.create_replica(spark.createDataFrame([("a", "b")], "k string, v string"), path)
    assert spark.read.parquet(path).count() == 0
    assert all(f.nullable for f in spark.read.parquet(path).schema.fields)


def test_write_append_adds_columns_without_rewriting(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "x")], "id bigint, old string").write.parquet(path)
    target = spark.read.parquet(path)
    schema = sinks.write_append(target, spark.createDataFrame([(1, "new")], "id bigint, extra string"), path)
    got = sorted((tuple(r) for r in sinks.read_replica(spark, path, schema).collect()), key=repr)
    assert got == sorted([(1, None, "new"), (1, "x", None)], key=repr)


def test_write_overwrite_writes_a_new_version(spark, scratch):
    store = sinks.ReplicaStore(f"{scratch}/store")
    current = spark.createDataFrame([(1, "keep", "gone")], "id bigint, v string, legacy string")
    location, schema = sinks.write_overwrite(current, spark.createDataFrame([(2, "n", "c")], "id bigint, v string, cur string"), store, "t")
    df = sinks.read_replica(spark, location, schema)
    assert df.columns == ["id", "v", "legacy", "cur"]
    assert [tuple(r) for r in df.collect()] == [(2, "n", None, "c")]
    assert current.count() == 1


def test_write_once_keeps_a_committed_folder(spark, scratch):
    path = f"{scratch}/batch=7"
    first = spark.createDataFrame([(1,), (2,)], "id int")
    assert sinks.write_once(first, path)
    assert not sinks.write_once(spark.createDataFrame([(3,)], "id int"), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    from tidesync.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
