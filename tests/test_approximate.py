"""Approximate and sampling reports stay within their stated error of exact values."""

from __future__ import annotations

import math
import os

import pytest

from compare import duck
from tidesync.plans import changefeed_reports, invoice_reports, runlog_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_approx_distinct_ids(spark, folder, con):
    exact = con.execute("SELECT count(DISTINCT id) FROM invoice_changes").fetchone()[0]
    got = changefeed_reports.approx_distinct_ids(spark, folder).collect()
    assert len(got) == 1
    assert abs(got[0]["distinct_ids"] - exact) <= 0.02 * exact


def test_approx_changed_ids_per_day(spark, folder, con):
    exact = dict(
        con.execute(
            "SELECT CAST(timezone('UTC', landed_at) AS DATE), count(DISTINCT id) FROM invoice_changes "
            "WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["distinct_ids"] for r in changefeed_reports.approx_changed_ids_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_approx_tables_per_day(spark, folder, con):
    exact = {
        (a, d): n
        for a, d, n in con.execute(
            "WITH r AS (SELECT DISTINCT ON (seq) * FROM sync_runs) SELECT source_alias, "
            "CAST(timezone('UTC', started_at) AS DATE), count(DISTINCT (source_schema, source_table)) FROM r GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["source_alias"], r["day"]): r["tables"] for r in runlog_reports.approx_tables_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n


def test_run_duration_quantiles(spark, folder, con):
    rows = con.execute(
        "WITH r AS (SELECT DISTINCT ON (seq) * FROM sync_runs) SELECT source_alias, "
        "list((epoch_us(finished_at) - epoch_us(started_at)) / 1e6 ORDER BY 1) FROM r GROUP BY 1"
    ).fetchall()
    durations = {a: sorted(v) for a, v in rows}
    got = {r["source_alias"]: r for r in runlog_reports.run_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(durations)
    for alias, values in durations.items():
        n = len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = got[alias][col]
            exact = values[max(0, math.ceil(q * n) - 1)]
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-9]
            ok_rank = any(abs(r - q * n) <= slack for r in ranks)
            assert ok_rank or abs(value - exact) <= 0.05 * abs(exact), (alias, col, value, exact)


def test_heavy_hitter_ids(spark, folder, con):
    total = con.execute("SELECT count(*) FROM invoice_changes WHERE id IS NOT NULL").fetchone()[0]
    counts = dict(con.execute("SELECT id, count(*) FROM invoice_changes WHERE id IS NOT NULL GROUP BY id").fetchall())
    got = {r["id"]: r["approx_changes"] for r in changefeed_reports.heavy_hitter_ids(spark, folder).collect()}
    for i, c in counts.items():
        if c >= 0.01 * total:
            assert i in got
        if c < 0.009 * total:
            assert i not in got
    for i, c in got.items():
        assert abs(c - counts[i]) <= 0.01 * counts[i]


def test_read_partition_bounds(spark, folder, con):
    ids = [r[0] for r in con.execute("SELECT id FROM invoices").fetchall()]
    n = len(ids)
    parts = sorted(invoice_reports.read_partition_bounds(spark, folder).collect(), key=lambda r: r["part"])
    assert [p["part"] for p in parts] == list(range(16))
    assert parts[0]["lower"] is None and parts[-1]["upper"] is None
    for a, b in zip(parts, parts[1:]):
        assert a["upper"] == b["lower"]
        assert a["upper"] is not None
    uppers = [p["upper"] for p in parts[:-1]]
    assert uppers == sorted(set(uppers))
    for p in parts:
        inside = sum(1 for i in ids if (p["lower"] is None or i >= p["lower"]) and (p["upper"] is None or i < p["upper"]))
        if n >= 1600:
            assert 0.9 * n / 16 <= inside <= 1.1 * n / 16
        else:
            assert n / 16 - 10 <= inside <= n / 16 + 10


def test_sample_reconcile(spark, folder, con):
    n = con.execute("SELECT count(*) FROM invoices_replica").fetchone()[0]
    bad = con.execute(
        "SELECT count(*) FROM invoices_replica r LEFT JOIN invoices s ON s.id = r.id WHERE s.id IS NULL OR "
        "s.\"Number\" IS DISTINCT FROM r.number OR s.customer_id IS DISTINCT FROM r.customer_id OR "
        "s.status IS DISTINCT FROM r.status OR s.total IS DISTINCT FROM r.total OR s.issued_on IS DISTINCT FROM r.issued_on "
        "OR s.notes IS DISTINCT FROM r.notes OR CAST(to_json(s.tags) AS VARCHAR) IS DISTINCT FROM r.tags OR "
        "s.created_at IS DISTINCT FROM r.created_at OR s.updated_at IS DISTINCT FROM r.updated_at"
    ).fetchone()[0]
    p = bad / n
    row = invoice_reports.sample_reconcile(spark, folder).collect()[0]
    assert abs(row["sampled"] - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)
    assert row["mismatched"] <= row["sampled"]
    assert abs(row["mismatch_rate"] - p) <= 4 * math.sqrt(p * (1 - p) / row["sampled"])
