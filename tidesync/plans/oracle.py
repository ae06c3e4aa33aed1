"""Registry of the DuckDB reference SQL kept beside each report module."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the stored tables registered as views."""
    from tidesync.plans import catalog_sql, changefeed_sql, invoice_sql, runlog_sql, table_sql

    out: dict[str, str] = {}
    for module in (catalog_sql, changefeed_sql, invoice_sql, runlog_sql, table_sql):
        out.update(module.SQL)
    return out
