"""IP range rules: parsing, validation and a scalable range-lookup join.

Spark has no range join: a bare ``start <= x <= end`` condition plans as a
nested-loop join.  Here every rule is exploded into the fixed-width buckets
``n >> shift`` it covers, so the lookup becomes an equi-join on the bucket
plus a range check, which Spark runs as a hash join.  For disjoint rules the
exploded table has at most ``rules + (max_value >> shift) + 1`` rows; the
shift is chosen from the rules themselves so that bound stays small, and the
exploded table is broadcast only when its counted size is under a limit.
Otherwise both sides are shuffled on the bucket, and adaptive execution splits
a bucket that a hot address makes skewed.

Validation uses the same buckets: two closed ranges that share a number share
the bucket of that number, so a sweep over each bucket's rules (ordered by
start) finds every overlapping pair without comparing all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenlog.functions.fields import field, split_fields
from lumenlog.operators.ranking import with_running_sum
from lumenlog.session import durable

UNKNOWN = "未知"  # label for an address no rule contains ("unknown")

_DIGITS = r"^[0-9]+\z"
_SHIFTS = [8, 12, 16, 20, 24, 28, 32, 40, 48, 56, 62]
# about 50 bytes per exploded row, so at most ~50 MB is sent to each executor;
# a whole IPv4 rule set at 16-bit buckets explodes to rules + 65,536 rows
BROADCAST_MAX_ROWS = 1_000_000


def parse_rule_lines(ip_rules: DataFrame) -> DataFrame:
    """Split rule lines on '|' and classify them.

    Returns ``line, start_num, end_num, province, reason`` where ``reason`` is
    null for a well-formed line or the first of ``short`` (fewer than seven
    fields), ``not_number`` (field 3 or 4 not ASCII digits, or too large) and
    ``reversed`` (start above end).  Overlaps are found by ``validate_rules``.
    """
    split = ip_rules.select("line", split_fields(F.col("line"), "|").alias("_f"))
    f = F.col("_f")
    s3, s4 = field(f, 3), field(f, 4)
    start = F.when(s3.rlike(_DIGITS), s3.try_cast("long"))
    end = F.when(s4.rlike(_DIGITS), s4.try_cast("long"))
    parsed = split.select("line", F.size(f).alias("_n"), start.alias("start_num"), end.alias("end_num"), field(f, 7).alias("province"))
    reason = (
        F.when(F.col("_n") < 7, F.lit("short"))
        .when(F.col("start_num").isNull() | F.col("end_num").isNull(), F.lit("not_number"))
        .when(F.col("start_num") > F.col("end_num"), F.lit("reversed"))
    )
    return parsed.select("line", "start_num", "end_num", "province", reason.alias("reason"))


@dataclass(frozen=True)
class BucketPlan:
    """How rules are cut into buckets: the shift and the exploded row count."""

    shift: int
    exploded_rows: int
    rules: int

    @property
    def broadcastable(self) -> bool:
        return self.exploded_rows <= BROADCAST_MAX_ROWS


def plan_buckets(rules: DataFrame, target_per_rule: int = 4) -> BucketPlan:
    """Pick the smallest shift whose exploded size stays near the rule count.

    One aggregate over the rules computes the exploded size for every
    candidate shift; only that single summary row reaches the driver.
    """
    # try_sum gives null instead of failing when a tiny shift overflows the count
    sizes = [
        F.try_sum(F.shiftright("end_num", s) - F.shiftright("start_num", s) + F.lit(1)).alias(f"s{s}")
        for s in _SHIFTS
    ]
    row = rules.agg(F.count(F.lit(1)).alias("n"), *sizes).first()
    n = int(row["n"])
    if n == 0:
        return BucketPlan(_SHIFTS[0], 0, 0)
    limit = max(target_per_rule * n, n + (1 << 16))
    for s in _SHIFTS:
        size = row[f"s{s}"]
        if size is not None and int(size) <= limit:
            return BucketPlan(s, int(size), n)
    return BucketPlan(_SHIFTS[-1], int(row[f"s{_SHIFTS[-1]}"]), n)


def explode_buckets(rules: DataFrame, shift: int) -> DataFrame:
    """One row per (rule, bucket it covers)."""
    buckets = F.sequence(F.shiftright("start_num", shift), F.shiftright("end_num", shift))
    return rules.withColumn("bucket", F.explode(buckets))


def validate_rules(rules: DataFrame) -> tuple[DataFrame, BucketPlan]:
    """Split well-formed rules into distinct triples with an ``overlap`` flag.

    ``rules`` holds ``start_num, end_num, province`` with ``start <= end``.
    Identical triples count once; every triple whose range shares a number
    with a different triple is flagged.
    """
    # the distinct rules feed both the size summary and the sweep: keep them once
    triples = durable(rules.select("start_num", "end_num", "province").distinct())
    plan = plan_buckets(triples)
    exploded = explode_buckets(triples, plan.shift)
    w = Window.partitionBy("bucket").orderBy("start_num", "end_num", "province")
    prev_end = F.max("end_num").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("start_num").over(w)
    hit = F.coalesce(prev_end >= F.col("start_num"), F.lit(False)) | F.coalesce(
        next_start <= F.col("end_num"), F.lit(False)
    )
    flagged = exploded.withColumn("_hit", hit).groupBy("start_num", "end_num", "province").agg(
        F.max("_hit").alias("overlap")
    )
    return flagged, plan


def valid_rules(ip_rules: DataFrame) -> tuple[DataFrame, BucketPlan]:
    """Valid, disjoint rules (``start_num, end_num, province``) and their bucket plan."""
    parsed = parse_rule_lines(ip_rules).where(F.col("reason").isNull())
    flagged, plan = validate_rules(parsed)
    # materialised once so every lookup against it reads a small finished table
    return durable(flagged.where(~F.col("overlap")).drop("overlap")), plan


def sorted_out_rules(ip_rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rules, and one row per distinct rejected line text with the first reason that applies."""
    parsed = parse_rule_lines(ip_rules)
    formed = parsed.where(F.col("reason").isNull())
    flagged = durable(validate_rules(formed)[0])
    triple = ["start_num", "end_num", "province"]
    overlapping = formed.join(flagged.where("overlap").select(*triple), on=triple, how="left_semi")
    rejected = parsed.where(F.col("reason").isNotNull()).select("line", "reason").unionByName(
        overlapping.select("line", F.lit("overlap").alias("reason"))
    )
    return flagged.where("NOT overlap").drop("overlap"), rejected.distinct()


def rejected_rules(ip_rules: DataFrame) -> DataFrame:
    """One row per distinct rejected line text with the first reason that applies."""
    return sorted_out_rules(ip_rules)[1]


def lookup(
    points: DataFrame,
    rules: DataFrame,
    plan: BucketPlan,
    key: str = "ip_num",
    out: str = "province",
    default: str = UNKNOWN,
) -> DataFrame:
    """Left range join: every row of ``points`` gets the label of the rule containing ``key``.

    Rules must be disjoint (see ``valid_rules``), so each row matches at most
    one rule and the output has exactly one row per input row.  Rows whose key
    no rule contains get ``default``.
    """
    exploded = explode_buckets(rules, plan.shift).select(
        F.col("bucket").alias("_bucket"),
        F.col("start_num").alias("_start"),
        F.col("end_num").alias("_end"),
        F.col("province").alias("_label"),
    )
    right = F.broadcast(exploded) if plan.broadcastable else exploded
    left = points.withColumn("_pbucket", F.shiftright(F.col(key), plan.shift))
    cond: Column = (
        (F.col("_pbucket") == F.col("_bucket")) & (F.col(key) >= F.col("_start")) & (F.col(key) <= F.col("_end"))
    )
    joined = left.join(right, cond, "left")
    return joined.select(*points.columns, F.coalesce(F.col("_label"), F.lit(default)).alias(out))


def merge_adjacent(rules: DataFrame) -> DataFrame:
    """Merge runs of touching rules (next start = previous end + 1) with the same label.

    A rule opens a run unless the rule ending just before it has the same
    province (an equi-join on ``end + 1 = start``); the run number is then a
    running count of openings in start order, computed across partitions.
    """
    prev = rules.select(
        (F.col("end_num") + F.lit(1)).alias("_next"), F.col("province").alias("_pprov")
    )
    marked = rules.join(
        prev, (F.col("start_num") == F.col("_next")) & (F.col("province") == F.col("_pprov")), "left"
    ).withColumn("_opens", F.when(F.col("_next").isNull(), 1).otherwise(0))
    runs = with_running_sum(marked, [F.col("start_num")], "_opens", "_run")
    return runs.groupBy("_run").agg(
        F.min("start_num").alias("start_num"),
        F.max("end_num").alias("end_num"),
        F.first("province").alias("province"),
        F.count(F.lit(1)).alias("rules"),
    ).drop("_run")


def network_blocks(ranges: DataFrame, bits: int = 32) -> DataFrame:
    """The fewest aligned blocks that fill each closed range: ``start_num, end_num, prefix, province``.

    For each block size at most two blocks of a range are left over once
    larger ones are taken: the first and the last of that size.
    """
    sizes = ranges.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_k"))
    first = F.call_function("shiftright", F.col("start_num") + size - 1, F.col("_k"))
    last = F.call_function("shiftright", F.col("end_num") + 1, F.col("_k")) - 1
    ends = sizes.select("*", size.alias("_size"), F.explode(F.array_distinct(F.array(first, last))).alias("_block"), first.alias("_first"), last.alias("_last"))
    # the block twice as large that holds this one reaches beyond the range
    low, high = F.col("_block") - F.col("_block") % 2, F.col("_block") - F.col("_block") % 2 + 1
    alone = (F.col("_k") == bits) | (low < F.col("_first")) | (high > F.col("_last"))
    return ends.where((F.col("_first") <= F.col("_last")) & alone).select(
        (F.col("_block") * F.col("_size")).alias("start_num"),
        ((F.col("_block") + 1) * F.col("_size") - 1).alias("end_num"),
        (F.lit(bits) - F.col("_k")).alias("prefix"),
        "province",
    )
