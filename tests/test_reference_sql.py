"""Every report with reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from tidesync.operators import text_rows
from tidesync.plans import catalog_reports, changefeed_reports, invoice_reports, runlog_reports, stream_reports, table_reports
from tidesync.plans.oracle import reference_sql

MODULES = [catalog_reports, changefeed_reports, invoice_reports, runlog_reports, stream_reports, table_reports]
ORDERED = {"state_report", "recent_runs"}
# Reports whose winner per id may be any of several change rows tied on
# (updated_at, landed_at); for those ids only membership is checked.
TIE_TOLERANT = {"compact_changes", "invoice_history", "sync_stream", "sync_during_stream", "sync_stream_with_deletes"}
TIED_IDS_SQL = """SELECT id FROM invoice_changes WHERE id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY id, updated_at, landed_at HAVING count(DISTINCT (
  "Number", customer_id, status, total, issued_on, notes, tags, created_at, currency, batch_id)) > 1"""


def report(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf001, name):
    con = duck(sf001)
    expected = duck_rows(con, reference_sql()[name])
    got = spark_rows(report(name)(spark, sf001))
    assert_same(got, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    con = duck(odd)
    expected = duck_rows(con, reference_sql()[name])
    got = spark_rows(report(name)(spark, odd))
    if name in TIE_TOLERANT:
        tied = {r[0] for r in con.execute(TIED_IDS_SQL).fetchall()}
        got = (got[0], [r for r in got[1] if r[0] not in tied])
        expected = (expected[0], [r for r in expected[1] if r[0] not in tied])
    assert_same(got, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["infer_keys", "verify_replicas", "watermark_lag"])
def test_large_and_small_tables_match_reference_sql(spark, odd, name, monkeypatch):
    """Large tables are joined in another way than small ones; here some of each are."""
    monkeypatch.setattr(text_rows, "LARGE_TABLE", 20)
    assert_same(spark_rows(report(name)(spark, odd)), duck_rows(duck(odd), reference_sql()[name]))
