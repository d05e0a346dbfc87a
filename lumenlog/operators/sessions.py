"""Inactivity-gap sessions per key, safe for keys that hold a large share of rows.

A session is a maximal run of one key's events in which each event follows
the previous one by at most ``gap`` seconds.  Events of one key that fall into
the same slice of time, as long as the gap, always share a session.  So events
are first summed up per slice, which Spark does partly before the shuffle, and
only those pieces are chained in order.  A key has at most as many pieces as
the time span has slices, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """Return ``key, session_start, session_end, hits`` for events ``(key, ts)``.

    A gap of exactly ``gap_seconds`` continues a session.
    """
    gap_us = gap_seconds * 1_000_000
    ev = events.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_t"))
    pieces = ev.groupBy("_k", F.floor(F.col("_t") / F.lit(gap_us)).alias("_slice")).agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("hits")
    )
    in_order = Window.partitionBy("_k").orderBy("_start")
    opens = F.coalesce(F.col("_start") - F.lag("_end").over(in_order) > F.lit(gap_us), F.lit(True))
    numbered = pieces.withColumn("_open", opens.cast("int")).withColumn(
        "_session", F.sum("_open").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = numbered.groupBy("_k", "_session").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("hits").alias("hits")
    )
    return sessions.select(
        F.col("_k").alias(key),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("hits").cast("long").alias("hits"),
    )
