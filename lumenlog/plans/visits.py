"""Jobs over the URL visit log: who is visited most, overall and per subject.

Every job reads ``visit_log`` from the data folder it is given.  A visit is
one distinct ``visit_id`` (replays count once); a URL split on ``/`` with
fewer than three fields is malformed and skipped.  Orderings always end with
``teacher`` ascending, so ties never depend on shuffle order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlog.functions.fields import field, last_field, split_fields
from lumenlog.functions.timeutil import utc_day
from lumenlog.operators.ranking import ordered_list_per_group, top_k, top_n_per_group, with_positions
from lumenlog.operators.visits import count_by_subject_teacher, count_by_teacher, distinct_visits, parse_visits
from lumenlog.session import durable, scratch_path
from lumenlog.sources.files import read_partitioned, write_partitioned
from lumenlog.sources.tables import Sources, read_table

LISTED_SUBJECTS = ["bigdata", "javaee", "php"]


def by_count() -> list:
    """Most visited first, then teacher in code-point order."""
    return [F.desc("cnt"), F.asc("teacher")]


def _visits(spark: SparkSession, data_dir: Sources, *keep: str, subjects: list[str] | None = None) -> DataFrame:
    log = read_table(spark, data_dir, "visit_log")
    if subjects is None:
        return distinct_visits(log, *keep)
    parsed = parse_visits(log, *keep).where(F.col("ok") & F.col("subject").isin(subjects)).drop("ok")
    return parsed.dropDuplicates(["visit_id"])


# ---------------------------------------------------------------- parsing


def parse_visit_url(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Every raw row (replays included) with its subject, teacher and ok flag."""
    return parse_visits(read_table(spark, data_dir, "visit_log"))


def split_url_fields(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Each distinct visit's URL split on '/', trailing empty fields dropped."""
    log = read_table(spark, data_dir, "visit_log").select("visit_id", "url").dropDuplicates(["visit_id"])
    fields = split_fields(F.col("url"), "/")
    return log.select("visit_id", fields.alias("fields"), F.size(fields).cast("long").alias("n_fields"))


def url_host_and_last_field(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Host (third field) and last field of each distinct visit's URL."""
    log = read_table(spark, data_dir, "visit_log").select("visit_id", "url").dropDuplicates(["visit_id"])
    fields = split_fields(F.col("url"), "/")
    host = F.when(F.size(fields) >= 3, field(fields, 3))
    return log.select("visit_id", host.alias("host"), last_field(fields).alias("last_field"))


def distinct_subjects(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """The distinct subjects of well-formed rows."""
    parsed = parse_visits(read_table(spark, data_dir, "visit_log"))
    return parsed.where(F.col("ok")).select("subject").distinct()


# ---------------------------------------------------------------- counting


def teacher_visit_counts(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Visits per teacher across all subjects, unordered."""
    return count_by_teacher(_visits(spark, data_dir))


def subject_teacher_counts(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Visits per (subject, teacher), unordered."""
    return count_by_subject_teacher(_visits(spark, data_dir))


def one_subject_counts(spark: SparkSession, data_dir: Sources, subject: str = "bigdata") -> DataFrame:
    """Teacher counts of one subject, matched exactly; the filter runs before any shuffle."""
    return count_by_subject_teacher(_visits(spark, data_dir, subjects=[subject]))


def subject_teacher_lists(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Every (teacher, cnt) of a subject in one list, most visited first, never cut."""
    counts = count_by_subject_teacher(_visits(spark, data_dir))
    lists = ordered_list_per_group(counts, "subject", [F.negative("cnt"), F.col("teacher")], ["teacher", "cnt"], "teachers")
    return lists.withColumn("n_teachers", F.size("teachers").cast("long"))


def subject_visit_share(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Visits per subject and their share of all well-formed visits."""
    per_subject = durable(_visits(spark, data_dir).groupBy("subject").agg(F.count(F.lit(1)).alias("visits")))
    total = per_subject.agg(F.sum("visits")).first()[0]
    return per_subject.select("subject", "visits", (F.col("visits") / F.lit(total)).cast("double").alias("share"))


def subject_daily_visits(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Distinct visits and distinct teachers per subject and UTC visit day."""
    visits = _visits(spark, data_dir, "visited_at").where(F.col("visited_at").isNotNull())
    daily = visits.withColumn("day", utc_day("visited_at"))
    return daily.groupBy("subject", "day").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("teacher").alias("teachers")
    )


# ---------------------------------------------------------------- ranking


def favorite_teacher(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """The single most visited teacher (no rows for an input without visits)."""
    return top_k(count_by_teacher(_visits(spark, data_dir)), by_count(), 1).select("teacher", "cnt")


def top_k_teachers(spark: SparkSession, data_dir: Sources, k: int = 10) -> DataFrame:
    """The first k teachers of the overall ranking, with positions."""
    return top_k(count_by_teacher(_visits(spark, data_dir)), by_count(), k)


def teacher_visit_ranking(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Every teacher with its 1-based position, delivered in position order."""
    return with_positions(count_by_teacher(_visits(spark, data_dir)), by_count())


def top3_teachers_per_subject(spark: SparkSession, data_dir: Sources, n: int = 3) -> DataFrame:
    """The n most visited teachers of every subject."""
    counts = count_by_subject_teacher(_visits(spark, data_dir))
    return top_n_per_group(counts, ["subject"], by_count(), n).select("subject", "teacher", "cnt", "pos")


def top3_teachers_listed_subjects(
    spark: SparkSession, data_dir: Sources, subjects: list[str] | None = None, n: int = 3
) -> DataFrame:
    """Top n teachers for a fixed subject list; other subjects are filtered out first."""
    chosen = list(subjects or LISTED_SUBJECTS)
    counts = count_by_subject_teacher(_visits(spark, data_dir, subjects=chosen))
    return top_n_per_group(counts, ["subject"], by_count(), n).select("subject", "teacher", "cnt", "pos")


def top3_teachers_nested(spark: SparkSession, data_dir: Sources, n: int = 3) -> DataFrame:
    """One row per subject with its top n as an ordered list of (teacher, cnt)."""
    flat = top3_teachers_per_subject(spark, data_dir, n)
    return ordered_list_per_group(flat, "subject", [F.col("pos")], ["teacher", "cnt"], "top")


def daily_top3_teachers_per_subject(spark: SparkSession, data_dir: Sources, n: int = 3) -> DataFrame:
    """Top n teachers per (UTC visit day, subject)."""
    visits = _visits(spark, data_dir, "visited_at").where(F.col("visited_at").isNotNull())
    counts = visits.withColumn("day", utc_day("visited_at")).groupBy("day", "subject", "teacher").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return top_n_per_group(counts, ["day", "subject"], by_count(), n).select("day", "subject", "teacher", "cnt", "pos")


# ---------------------------------------------------------------- approximate


def approx_distinct_teachers_per_subject(spark: SparkSession, data_dir: Sources, lg_registers: int = 14) -> DataFrame:
    """Exact visits and a HyperLogLog estimate of distinct teachers per subject."""
    return _visits(spark, data_dir).groupBy("subject").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("teacher", lg_registers)).cast("double").alias("approx_teachers"),
    )


def approx_teacher_visit_quantiles(spark: SparkSession, data_dir: Sources, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of per-teacher visit counts in each subject (rank error 1/accuracy)."""
    counts = count_by_subject_teacher(_visits(spark, data_dir))
    q = F.percentile_approx("cnt", [0.5, 0.9], accuracy)
    agg = counts.groupBy("subject").agg(F.count(F.lit(1)).alias("teachers"), q.alias("_q"))
    return agg.select(
        "subject", "teachers", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


# ---------------------------------------------------------------- written outputs

_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("subject", T.StringType()),
        T.StructField("teacher", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("subject_dir", T.StringType()),
    ]
)


def subject_partitioned_counts(spark: SparkSession, data_dir: Sources, out_path: str | None = None) -> DataFrame:
    """Write (subject, teacher) counts with one directory per subject and read them back.

    Directories are named by a copy of the subject, and the subject itself is
    kept in the files, so subjects that a path cannot carry read back exactly.
    """
    path = out_path or scratch_path(spark, "subject-counts")
    counts = count_by_subject_teacher(_visits(spark, data_dir))
    write_partitioned(counts, "subject", path, dir_column="subject_dir")
    return read_partitioned(spark, path, _COUNT_SCHEMA).select("subject", "teacher", "cnt")


def visit_log_dedup(spark: SparkSession, data_dir: Sources, out_path: str | None = None) -> DataFrame:
    """Write one row per distinct visit_id (replays removed, malformed URLs kept) and read it back."""
    path = out_path or scratch_path(spark, "visit-dedup")
    log = read_table(spark, data_dir, "visit_log").select("visit_id", "visited_at", "received_at", "url")
    log.dropDuplicates(["visit_id"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- forecast


def daily_subject_visits(visits: DataFrame) -> DataFrame:
    """Distinct visits per (subject, UTC visit day), days without visits filled with 0.

    Each subject's calendar runs from its first visit day to the last day of
    the whole log, built with ``sequence`` per subject (no cross join).
    """
    dated = visits.where(F.col("visited_at").isNotNull()).withColumn("day", utc_day("visited_at"))
    daily = durable(dated.groupBy("subject", "day").agg(F.count(F.lit(1)).alias("visits")))
    end = daily.agg(F.max("day")).first()[0]
    spans = daily.groupBy("subject").agg(F.min("day").alias("_first"))
    grid = spans.select("subject", F.explode(F.sequence("_first", F.lit(end).cast("date"))).alias("day"))
    return grid.join(daily, ["subject", "day"], "left").select(
        "subject", "day", F.coalesce("visits", F.lit(0)).cast("long").alias("visits")
    )


def forecast_next_day(daily: DataFrame, level_days: int = 7, trend_days: int = 14) -> DataFrame:
    """Next-day visits per subject: recent mean moved along a least-squares trend.

    With t the day offset from the last day (0, -1, ...), the level is the
    mean of the last ``level_days`` days and the trend the least-squares slope
    over the last ``trend_days`` days; the forecast is
    ``max(0, level + slope * (1 - mean t of the level days))``.
    """
    as_of = F.max("day").over(Window.partitionBy("subject"))
    offsets = daily.withColumn("_asof", as_of).withColumn("t", F.datediff("day", "_asof").cast("double"))
    recent = offsets.where(F.col("t") > F.lit(-trend_days)).withColumn("y", F.col("visits").cast("double"))
    in_level = F.col("t") > F.lit(-level_days)
    stats = recent.groupBy("subject").agg(
        F.max("_asof").alias("as_of"),
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.avg(F.when(in_level, F.col("y"))).alias("level"),
        F.avg(F.when(in_level, F.col("t"))).alias("level_t"),
        F.max(F.when(F.col("t") == 0, F.col("visits"))).alias("last_day_visits"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    forecast = F.greatest(F.lit(0.0), F.col("level") + slope * (F.lit(1.0) - F.col("level_t")))
    return stats.select(
        "subject",
        F.date_add("as_of", 1).alias("forecast_day"),
        forecast.alias("forecast_visits"),
        F.col("level").alias("mean_recent"),
        slope.alias("trend_per_day"),
        F.coalesce("last_day_visits", F.lit(0)).cast("long").alias("last_day_visits"),
        F.col("n").alias("history_days"),
    )


def subject_visit_forecast(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Forecast of next-day distinct visits per subject from the daily history."""
    return forecast_next_day(daily_subject_visits(_visits(spark, data_dir, "visited_at")))


# ---------------------------------------------------------------- spread over subjects


def teacher_subject_spread(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Per teacher: how many subjects list them, their main subject and its share.

    A teacher visited under several subject hosts (or under case variants of
    one subject) shows ``subjects > 1`` and a ``top_share`` below 1.  The main
    subject is the one with most visits, ties going to the smaller subject in
    code-point order.  One aggregation over the (subject, teacher) counts,
    combined on the map side.
    """
    counts = count_by_subject_teacher(_visits(spark, data_dir))
    top = F.min_by(F.struct("subject", "cnt"), F.struct(F.negative("cnt"), F.col("subject")))
    spread = counts.groupBy("teacher").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("cnt").alias("visits"), top.alias("_top")
    )
    return spread.select(
        "teacher",
        "subjects",
        "visits",
        F.col("_top.subject").alias("top_subject"),
        F.col("_top.cnt").alias("top_subject_visits"),
        (F.col("_top.cnt") / F.col("visits")).alias("top_share"),
    )
