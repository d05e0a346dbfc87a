"""Jobs that turn raw records into tables for readers: teachers, their trends, file keywords, text deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.timeutil import utc_day
from lumenlog.operators.ranking import count_by, top_n_per_group, with_group_positions, with_positions
from lumenlog.operators.records import parsed_rows, rejected_lines
from lumenlog.operators.visits import course_visits, distinct_visits
from lumenlog.operators.words import terms_of
from lumenlog.plans.access import province_hit_counts
from lumenlog.plans.notes import word_count
from lumenlog.plans.people import TEACHER_SCHEMA
from lumenlog.plans.visits import top3_teachers_per_subject
from lumenlog.session import durable, scratch_path
from lumenlog.sources.tables import Sources, read_table


def canonical_teacher_ranking(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Teachers of each subject by visits, with all spellings of a course URL counted as one."""
    counts = count_by(course_visits(read_table(spark, data_dir, "visit_log")), "subject", "teacher", name="visits")
    return with_group_positions(counts, "subject", [F.desc("visits"), F.col("teacher")])


def teacher_weekly_trend(spark: SparkSession, data_dir: Sources, least_visits: int = 10) -> DataFrame:
    """Change of each teacher's visits from week to week (Sunday to Saturday, UTC).

    Weeks in which a teacher has fewer than ``least_visits``, and had so the
    week before, are left out.
    """
    visits = distinct_visits(read_table(spark, data_dir, "visit_log"), "visited_at").where("visited_at IS NOT NULL")
    day = utc_day("visited_at")
    weekly = durable(count_by(visits.select("teacher", F.date_sub(day, F.dayofweek(day) - 1).alias("week")), "teacher", "week", name="visits"))
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    now = weekly.select("teacher", "week", "visits", F.lit(0).alias("prev_visits"))
    then = weekly.select("teacher", F.date_add("week", 7).alias("week"), F.lit(0), "visits")
    both = now.union(then).groupBy("teacher", "week").agg(F.sum("visits").alias("visits"), F.sum("prev_visits").alias("prev_visits"))
    kept = both.where((F.col("week") > F.lit(first)) & (F.col("week") <= F.lit(last)) & (F.greatest("visits", "prev_visits") >= least_visits))
    change = F.col("visits") - F.col("prev_visits")
    return kept.select("*", change.alias("change"), F.try_divide(change, F.col("prev_visits")).alias("change_rate"))


def file_keywords(spark: SparkSession, data_dir: Sources, n: int = 10) -> DataFrame:
    """The terms that set each text file apart most: frequent in it, found in few others."""
    terms = read_table(spark, data_dir, "note_lines").select("file_id", F.explode(terms_of("line")).alias("term"))
    counts = durable(count_by(terms, "file_id", "term", name="counts"))
    total = counts.select("file_id").distinct().count()
    scored = counts.join(count_by(counts, "term", name="files"), "term").withColumn(
        "score", F.round(F.col("counts") * F.log(F.lit(total) / F.col("files")), 6)
    )
    best = top_n_per_group(scored.where("score > 0"), ["file_id"], [F.desc("score"), F.asc("term")], n)
    return best.select("file_id", "pos", "term", "counts", "files", "score")


def teacher_registry(spark: SparkSession, data_dir: Sources, out_path: str | None = None) -> DataFrame:
    """One record per teacher id, written as a table and read back.

    Next to ``registry`` lie ``conflicts``, all records of ids whose records
    differ, and ``quarantine``, the lines that do not parse, with a reason.
    """
    root = out_path or scratch_path(spark, "teacher-registry")
    lines = read_table(spark, data_dir, "teacher_lines")
    rejected_lines(lines, ",", TEACHER_SCHEMA).write.mode("overwrite").parquet(f"{root}/quarantine")
    records = durable(parsed_rows(lines, ",", TEACHER_SCHEMA).distinct())
    versions = count_by(records, "id", name="versions")
    records.join(versions.where("versions = 1"), "id", "left_semi").write.mode("overwrite").parquet(f"{root}/registry")
    records.join(versions.where("versions > 1"), "id", "left_semi").write.mode("overwrite").parquet(f"{root}/conflicts")
    return spark.read.parquet(f"{root}/registry")


def load_text_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Distinct lines of plain text files, with how often each occurs.

    ``paths`` gives each source's own file or folder.  Lines end at LF, CR LF or
    CR and are otherwise kept as they are.
    """
    texts = [spark.read.text(path).select(F.lit(source).alias("source"), F.col("value").alias("line")) for source, path in paths.items()]
    return count_by(reduce(DataFrame.union, texts), "source", "line", name="occurrences")


def teacher_name_variants(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Teachers of one subject whose names are one character apart, to find misspelt course URLs.

    Two names that differ in one place are equal once that place is cut out of
    both, or out of the longer one.  So names meet through hashes of what is
    left of them without one character, and no name is compared with all others.
    """
    names = durable(count_by(course_visits(read_table(spark, data_dir, "visit_log")), "subject", "teacher", name="visits"))
    size = F.char_length("teacher")
    without = lambda name, i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
    cuts = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(i.alias("place"), F.xxhash64(without("teacher", i)).alias("rest")))
    cut = durable(names.select("*", size.alias("size"), F.inline(cuts)))
    side = lambda df, s: df.select(*(F.col(c).alias(c + s) for c in df.columns))
    same = (F.col("subject_a") == F.col("subject_b")) & (F.col("rest_a") == F.col("rest_b"))
    replaced = side(cut, "_a").join(
        side(cut, "_b"), same & (F.col("place_a") == F.col("place_b")) & (F.col("size_a") == F.col("size_b")) & (F.col("teacher_a") < F.col("teacher_b"))
    )
    # Cutting either of two equal neighbours leaves the same rest.
    longer = side(cut.dropDuplicates(["subject", "teacher", "rest"]), "_a")
    shorter = side(names.select("*", size.alias("size"), F.xxhash64("teacher").alias("rest")), "_b")
    inserted = longer.join(shorter, same & (F.col("size_a") == F.col("size_b") + 1))
    # The texts themselves decide, since hashes may agree by chance.
    replaced = replaced.where(without("teacher_a", F.col("place_a")) == without("teacher_b", F.col("place_b")))
    inserted = inserted.where(without("teacher_a", F.col("place_a")) == F.col("teacher_b"))
    columns = ["subject_a", "teacher_a", "teacher_b", "visits_a", "visits_b"]
    pairs = replaced.select(*columns).union(inserted.select(*columns))
    swap = F.col("teacher_a") > F.col("teacher_b")
    pick = lambda x, y, name: F.when(swap, F.col(y)).otherwise(F.col(x)).alias(name)
    return pairs.select(
        F.col("subject_a").alias("subject"),
        pick("teacher_a", "teacher_b", "name_a"),
        pick("teacher_b", "teacher_a", "name_b"),
        pick("visits_a", "visits_b", "visits_a"),
        pick("visits_b", "visits_a", "visits_b"),
    )


def site_report(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Top teachers per subject, hits per province and word counts in one table, with positions."""
    teachers = top3_teachers_per_subject(spark, data_dir).select(
        F.lit("teachers").alias("report"), F.col("subject").alias("grp"), F.col("teacher").alias("item"), "cnt", "pos"
    )
    provinces = with_positions(province_hit_counts(spark, data_dir), [F.desc("cnt"), F.asc("province")])
    words = word_count(spark, data_dir)
    return teachers.union(provinces.select(F.lit("provinces"), F.lit(""), "province", "cnt", "pos")).union(
        words.select(F.lit("words"), F.lit(""), "word", "counts", "pos")
    )
