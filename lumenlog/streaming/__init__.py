"""Structured Streaming versions of the jobs.

Every job reads its raw table as a stream of appended parquet files, keeps
its progress and state in a checkpoint folder, and can be stopped and
restarted any number of times without losing or double-counting a row:

* append-only outputs go to Spark's file sink, whose commit log makes each
  micro-batch visible exactly once;
* running aggregates use update output mode: ``foreachBatch`` writes the keys
  that a micro-batch changed to a folder of its own, so a replayed micro-batch
  replaces what it wrote, and readers take the newest value of each key;
* replays are removed with ``dropDuplicates`` on the row id, whose state
  lives in the checkpoint (a RocksDB state store is advisable for large id
  sets).

``run_*`` functions process everything available and return; ``read_*``
functions return the current result.
"""
