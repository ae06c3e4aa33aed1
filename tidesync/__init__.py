"""tidesync: keep central copies of many source tables current with Spark.

The library discovers source tables from their catalogs, plans a load mode per
table, extracts changed rows by watermark, applies upserts and deletes as
distributed joins, follows new source columns, stamps rows with their origin,
and keeps an append-only run log from which every piece of state is derived.

Packages:

* ``sources``   -- reading source tables and writing replicas, stages and logs
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame-to-DataFrame building blocks (no I/O)
* ``plans``     -- end-to-end jobs and the named reports over stored tables
* ``streaming`` -- Structured Streaming jobs over landed change feeds and logs
"""

from tidesync.session import checkpoint_root, ensure_utc, new_work_dir

__all__ = ["checkpoint_root", "ensure_utc", "new_work_dir"]
