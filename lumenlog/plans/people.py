"""Typed sorting of delimited people records.

``teacher_lines`` holds comma-delimited ``id,name,age,fv`` records (fv a
decimal score); ``score_lines`` holds space-delimited ``name age fv`` with
integer scores.  Lines that do not parse are skipped (and, where a job says
so, quarantined with their reason).  Sorted outputs carry a 1-based ``pos``
and are delivered in that order; every ordering ends with all columns so
only identical rows can swap places.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlog.operators.ranking import count_by, top_k, with_positions
from lumenlog.operators.records import parsed_rows, rejected_lines, schema_of
from lumenlog.session import scratch_path
from lumenlog.sources.tables import Sources, read_table


@dataclass
class Teacher:
    """One comma-delimited teacher record."""

    id: int
    name: str
    age: int
    fv: float


@dataclass
class Scored:
    """One space-delimited score record."""

    name: str
    age: int
    fv: int


TEACHER_SCHEMA = schema_of(Teacher, {"id": T.LongType()})
SCORE_SCHEMA = schema_of(Scored)

TEACHER_VIEW = "t_boy"

# all teacher columns, best score first, then youngest, then id and name
TEACHER_ORDER_QUERY = """
SELECT id, name, age, fv
FROM t_boy
ORDER BY fv DESC, age ASC, id ASC, name ASC
"""


def teachers(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Parsed teacher rows (id, name, age, fv); lines that do not parse are skipped."""
    return parsed_rows(read_table(spark, data_dir, "teacher_lines"), ",", TEACHER_SCHEMA, trim_numbers=True)


def scores(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Parsed score rows (name, age, fv); numbers must be exact, no spaces allowed."""
    return parsed_rows(read_table(spark, data_dir, "score_lines"), " ", SCORE_SCHEMA, trim_numbers=False)


# ---------------------------------------------------------------- parsing


def parse_teacher_lines(spark: SparkSession, data_dir: Sources, quarantine_path: str | None = None) -> DataFrame:
    """Parsed teacher rows; rejected lines are written to a quarantine with their reason."""
    path = quarantine_path or scratch_path(spark, "teacher-quarantine")
    lines = read_table(spark, data_dir, "teacher_lines")
    rejected_lines(lines, ",", TEACHER_SCHEMA).write.mode("overwrite").parquet(path)
    return parsed_rows(lines, ",", TEACHER_SCHEMA)


def rejected_teacher_lines(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Distinct rejected teacher lines with their first reason and how often they occur."""
    return count_by(rejected_lines(read_table(spark, data_dir, "teacher_lines"), ",", TEACHER_SCHEMA), "line", "reason", name="occurrences")


def parse_score_lines(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Parsed score rows (name, age, fv)."""
    return scores(spark, data_dir)


def format_score_records(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Each score row rendered as ``name:<name>, age: <age> , fv: <fv>``."""
    rows = scores(spark, data_dir)
    record = F.concat(
        F.lit("name:"), F.col("name"), F.lit(", age: "), F.col("age").cast("string"), F.lit(" , fv: "), F.col("fv").cast("string")
    )
    return rows.select(record.alias("record"))


# ---------------------------------------------------------------- sorting


def score_then_age() -> list:
    return [F.desc("fv"), F.asc("age"), F.asc("name")]


def age_only() -> list:
    return [F.asc("age"), F.asc("name"), F.asc("fv")]


def derived_key() -> list:
    """The score-then-age order written as one computed key ``(-fv, age)``.

    Sorting by a struct compares its fields in order; the score is widened
    before negation so no value overflows.  Same order as ``score_then_age``.
    """
    return [F.asc(F.struct(F.negative(F.col("fv").cast("long")), F.col("age"))), F.asc("name")]


SORT_RULES = {"score_then_age": score_then_age, "age_only": age_only, "derived_key": derived_key}
DEFAULT_RULES = ["score_then_age", "age_only"]


def score_sort(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Score rows by fv descending, then age ascending, with positions."""
    return with_positions(scores(spark, data_dir), score_then_age())


def score_sort_by_rule(spark: SparkSession, data_dir: Sources, rules: list[str] | None = None) -> DataFrame:
    """Score rows under each named ordering rule, with positions within the rule."""
    rows = scores(spark, data_dir)
    out = None
    for name in rules or DEFAULT_RULES:
        ranked = with_positions(rows, SORT_RULES[name]()).select(F.lit(name).alias("rule"), "name", "age", "fv", "pos")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def teacher_filter_sort(spark: SparkSession, data_dir: Sources, threshold: float = 98.0) -> DataFrame:
    """Teachers with fv strictly above the threshold, best first, with positions."""
    kept = teachers(spark, data_dir).where(F.col("fv") > F.lit(threshold))
    return with_positions(kept, [F.desc("fv"), F.asc("age"), F.asc("id"), F.asc("name")])


def teacher_project_sort(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Teachers projected to name, age and fv, best first, with positions."""
    kept = teachers(spark, data_dir).select("name", "age", "fv")
    return with_positions(kept, [F.desc("fv"), F.asc("age"), F.asc("name")])


def teacher_sql_order_by(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Teachers sorted by SQL text over the registered view ``t_boy``, with positions."""
    teachers(spark, data_dir).createOrReplaceTempView(TEACHER_VIEW)
    ordered = spark.sql(TEACHER_ORDER_QUERY)
    return with_positions(ordered, [F.desc("fv"), F.asc("age"), F.asc("id"), F.asc("name")])


def preview_teacher_rows(spark: SparkSession, data_dir: Sources, n: int = 20) -> DataFrame:
    """The first n teachers by id (then name, age, fv), with positions."""
    return top_k(teachers(spark, data_dir), [F.asc("id"), F.asc("name"), F.asc("age"), F.asc("fv")], n)
