"""Paths from teacher to teacher that many visitors follow within one session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.operators.ranking import in_order, previous_value, running_sums
from lumenlog.plans.audience import visits_of_clients
from lumenlog.session import durable
from lumenlog.sources.tables import Sources


def session_steps(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``session, place, path``: each step from one stop of a session to the next, with places that count on through all stops.

    Visits to one teacher directly after one another are one stop; a gap of
    more than ``gap_seconds`` starts a session.  Rows are sorted over all
    visitors at once, and only once, so a crawler's visits are spread like any others.
    """
    rows = visits.select("visitor_id", "visit_id", "teacher", F.unix_micros("visited_at").alias("t"))
    rows = in_order(rows, [F.col("visitor_id"), F.col("t"), F.col("visit_id")])
    rows = previous_value(rows.withColumn("own", F.struct("visitor_id", "t", "teacher")), "own", "before")
    before = F.col("before")
    opens = before.isNull() | (before["visitor_id"] != F.col("visitor_id")) | (F.col("t") - before["t"] > gap_seconds * 1_000_000)
    # A visit that is no stop of its own has the teacher of the stop before it.
    stops = rows.select("_part", "_rid", before["teacher"].alias("from"), "teacher", opens.cast("int").alias("opens"), F.lit(1).alias("stop"))
    stops = stops.where((F.col("opens") == 1) | (F.col("from") != F.col("teacher")))
    numbered = running_sums(stops, {"session": "opens", "place": "stop"})
    return numbered.where("opens = 0").select("session", "place", F.array("from", "teacher").alias("path"))


def frequent_paths(steps: DataFrame, least_sessions: int) -> DataFrame:
    """``path, sessions`` for all runs of two or more stops that enough sessions contain.

    A path can only be frequent if the paths without its first and without its
    last stop are.  So paths grow by one stop at a time, and only where both
    parts were frequent.
    """
    found = []
    longer = durable(steps)
    while True:
        counts = longer.select("path", "session").distinct().groupBy("path").agg(F.count("*").alias("sessions"))
        frequent = durable(counts.where(F.col("sessions") >= least_sessions))
        found.append(frequent)
        if frequent.isEmpty():
            break
        here = longer.join(frequent, "path", "left_semi").select("session", "place", "path")
        after = here.select("session", (F.col("place") - 1).alias("place"), F.element_at("path", -1).alias("next"))
        longer = durable(here.join(after, ["session", "place"]).select("session", "place", F.concat("path", F.array("next")).alias("path")))
    out = found[0]
    for paths in found[1:]:
        out = out.union(paths)
    return out


def session_path_patterns(spark: SparkSession, data_dir: Sources, least_sessions: int = 10) -> DataFrame:
    """Paths through teachers that at least ``least_sessions`` sessions contain."""
    visits = visits_of_clients(spark, data_dir).where("visited_at IS NOT NULL")
    return frequent_paths(session_steps(visits), least_sessions)
