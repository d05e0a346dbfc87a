"""Visit-log preparation shared by the ranking jobs.

A visit is one distinct ``visit_id``: a replayed delivery repeats the whole
row, so any copy represents the visit.  URLs are parsed before the
de-duplication shuffle so only the short ``(visit_id, subject, teacher)``
tuple crosses the network, and malformed rows are dropped before it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlog.functions.urls import percent_decoded, url_subject_teacher


def parse_visits(visit_log: DataFrame, *keep: str) -> DataFrame:
    """Add ``subject``, ``teacher`` and ``ok`` to every row (replays included)."""
    subject, teacher, ok = url_subject_teacher(F.col("url"))
    return visit_log.select("visit_id", *keep, subject.alias("subject"), teacher.alias("teacher"), ok.alias("ok"))


def distinct_visits(visit_log: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct ``visit_id`` with a well-formed URL."""
    # de-duplicate before filtering: a filter on the parsed flag would be pushed
    # below the parsing projection and split every URL a second time
    unique = parse_visits(visit_log, *keep).dropDuplicates(["visit_id"])
    return unique.where(F.col("ok")).drop("ok")


def count_by_subject_teacher(visits: DataFrame) -> DataFrame:
    """Visits per (subject, teacher)."""
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))


def count_by_teacher(visits: DataFrame) -> DataFrame:
    """Visits per teacher over all subjects."""
    return visits.groupBy("teacher").agg(F.count(F.lit(1)).alias("cnt"))


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def course_visits(visit_log: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct visit to a course: ``*keep, subject, teacher``, whatever way its URL is spelled.

    Scheme, port, query, fragment, host case and trailing slashes are ignored.
    A ``www`` host has its subject in the first part of the path.
    """
    others = [c for c in keep if c != "visit_id"]
    fields = F.array_remove(F.split(F.get(F.split(F.regexp_extract(F.trim("url", F.lit(" \t\r\n")), r"^[^?#]*", 0), "://", 2), 1), "/"), "")
    parts = visit_log.select("visit_id", *others, fields.alias("f"))
    host = F.substring_index(F.substring_index(_lower(F.get("f", 0)), ":", 1), ".", 1)
    www = F.col("host") == "www"
    named = parts.select("visit_id", *others, "f", host.alias("host")).select(
        "visit_id",
        *others,
        F.when(www, _lower(F.get("f", 1))).otherwise(F.col("host")).alias("subject"),
        F.when(F.size("f") > F.when(www, 2).otherwise(1), percent_decoded(F.get("f", F.size("f") - 1))).alias("teacher"),
    )
    # Copies of a visit id are equal.  They are dropped between parsing and filtering:
    # filters would otherwise move below the parsing and repeat it for each condition.
    return named.dropDuplicates(["visit_id"]).where("subject <> '' AND teacher <> ''").select(*keep, "subject", "teacher")
