"""Who visits which teachers: people, their return, and what they also visit.

``visit_clients`` tells the browser cookie (``visitor_id``) and the account
(``user_id``) behind a visit.  Visits to courses are those of
``lumenlog.operators.visits.course_visits``.  Visits are summed up per visitor
before anything else, so a crawler is one row per teacher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.functions.timeutil import utc_day
from lumenlog.operators.components import smallest_reachable
from lumenlog.operators.ranking import top_k, top_n_per_group, with_group_positions, with_positions
from lumenlog.operators.visits import course_visits
from lumenlog.session import durable, scratch_path
from lumenlog.sources.tables import Sources, read_table

#: Registers (as a power of two) of the visitor sketches: a standard error of 0.8%.
SKETCH_BITS = 14

#: Members of sets that are kept as bits of one 64-bit number.
COMMON_MEMBERS = 63


def visits_of_clients(spark: SparkSession, data_dir: Sources, how: str = "inner") -> DataFrame:
    """Course visits with ``visitor_id``; ``how="left"`` keeps those without one."""
    visits = course_visits(read_table(spark, data_dir, "visit_log"), "visit_id", "visited_at")
    clients = read_table(spark, data_dir, "visit_clients").where("visitor_id IS NOT NULL").select("visit_id", "visitor_id")
    return visits.join(clients, "visit_id", how)


def teacher_audience(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Visits and visitors of each teacher, and how many visitors came back on another day (UTC)."""
    day = utc_day("visited_at")
    people = visits_of_clients(spark, data_dir, "left").groupBy("subject", "teacher", "visitor_id").agg(
        F.count("*").alias("n"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    known = F.col("visitor_id").isNotNull()
    teachers = people.groupBy("subject", "teacher").agg(
        F.sum("n").alias("visits"), F.count_if(known).alias("visitors"), F.count_if(known & (F.col("first") < F.col("last"))).alias("came_back")
    )
    return with_group_positions(teachers, "subject", [F.desc("visitors"), F.col("teacher")])


def visitor_retention(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """How many of each week's new visitors have visits in that and later weeks (Sunday to Saturday, UTC)."""
    day = utc_day("visited_at")
    log = read_table(spark, data_dir, "visit_log").select("visit_id", F.date_sub(day, F.dayofweek(day) - 1).alias("week"))
    clients = read_table(spark, data_dir, "visit_clients").where("visitor_id IS NOT NULL").select("visit_id", "visitor_id")
    # copies of a visit change nothing: only which weeks a visitor came in counts
    weeks = log.where("week IS NOT NULL").join(clients, "visit_id").groupBy("visitor_id").agg(F.collect_set("week").alias("weeks"))
    came = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    after = F.floor(F.datediff("week", "first_week") / 7).alias("weeks_after")
    counts = came.groupBy("first_week", after).agg(F.count("*").alias("returned"))
    new = F.max(F.when(F.col("weeks_after") == 0, F.col("returned"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("new_visitors", new).select(
        "first_week", "weeks_after", "new_visitors", "returned", (F.col("returned") / F.col("new_visitors")).alias("rate")
    )


def people_behind_visits(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """The person behind each cookie: cookies that share accounts, over any number of steps.

    A person is named by their lowest ``visitor_id``; ``accounts`` counts the
    accounts they signed in to.
    """
    clients = read_table(spark, data_dir, "visit_clients")
    cookies = clients.where("visitor_id IS NOT NULL").select("visitor_id").distinct()
    links = durable(clients.where("visitor_id IS NOT NULL AND user_id IS NOT NULL").select("visitor_id", "user_id").distinct())
    # The lowest cookie of an account stands for the account.
    holders = links.groupBy("user_id").agg(F.min("visitor_id").alias("holder"))
    groups = smallest_reachable(links.join(holders, "user_id"), "visitor_id", "holder")
    person = F.coalesce("root", "visitor_id").alias("person_id")
    people = cookies.join(groups.withColumnRenamed("node", "visitor_id"), "visitor_id", "left").select("visitor_id", person)
    owners = holders.join(people, F.col("holder") == F.col("visitor_id")).groupBy("person_id").agg(F.count("*").alias("accounts"))
    return people.join(owners, "person_id", "left").select("visitor_id", "person_id", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))


# ---------------------------------------------------------------- visitors of any range of days


def store_daily_visitors(spark: SparkSession, data_dir: Sources, path: str) -> None:
    """Writes one sketch of its visitors per subject and day (UTC)."""
    visits = visits_of_clients(spark, data_dir).where("visited_at IS NOT NULL")
    sketch = F.hll_sketch_agg("visitor_id", SKETCH_BITS).alias("sketch")
    visits.groupBy("subject", utc_day("visited_at").alias("day")).agg(sketch).write.mode("overwrite").parquet(path)


def count_range_visitors(daily: DataFrame, longest: int = 31) -> DataFrame:
    """Visitors of each subject in every range of up to ``longest`` days, from daily sketches.

    Someone who comes on several days counts once: sketches of days merge into
    that of the range.  Each daily sketch moves once.
    """
    day = F.unix_date("day")
    ahead = Window.partitionBy("subject").orderBy(day).rangeBetween(0, longest - 1)
    following = daily.select("subject", F.col("day").alias("first_day"), F.collect_list(F.struct("day", "sketch")).over(ahead).alias("days"))
    days = F.array_sort("days")
    found = "array<struct<last_day: date, visitors: double>>"
    start = F.struct(F.get(days, F.lit(0))["sketch"].alias("all"), F.array().cast(found).alias("ranges"))

    def grown(state, d):
        union = F.hll_union(state["all"], d["sketch"])
        return F.transform(
            F.array(union),
            lambda u: F.struct(
                u.alias("all"),
                F.concat(
                    state["ranges"], F.array(F.struct(d["day"].alias("last_day"), F.hll_sketch_estimate(u).cast("double").alias("visitors")))
                ).alias("ranges"),
            ),
        )[0]

    ranges = F.aggregate(days, start, grown, lambda state: state["ranges"])
    return following.select("subject", "first_day", F.inline(ranges)).select("subject", "first_day", "last_day", "visitors")


def visitor_range_counts(spark: SparkSession, data_dir: Sources, path: str | None = None) -> DataFrame:
    """Visitors of each subject in every range of days up to a month, answered from stored summaries."""
    path = path or scratch_path(spark, "daily-visitors")
    store_daily_visitors(spark, data_dir, path)
    return count_range_visitors(spark.read.parquet(path))


# ---------------------------------------------------------------- others also visited


def overlapping_sets(members: DataFrame, least: int) -> DataFrame:
    """``a, b, together`` for sets that share at least ``least`` members (``owner, member`` rows, all different).

    The most common members, such as crawlers, are bits of one number per set,
    and two such numbers tell how many of them both sets have.  All other
    members lead from set to set.  Sets that share nothing but common members
    must be found too: of these, each set leaves out its ``least - 1`` most
    common ones, and two sets that share ``least`` still meet in another.
    """
    common = members.groupBy("member").agg(F.count("*").alias("owners")).where("owners > 1")
    shared_ones = durable(members.join(common, "member"))
    top = top_k(shared_ones.select("member", "owners").distinct(), [F.desc("owners"), F.desc("member")], COMMON_MEMBERS, "place")
    placed = shared_ones.select("owner", "member").join(F.broadcast(top.select("member", "place")), "member", "left")
    top_ones = durable(placed.where("place IS NOT NULL"))
    bits = top_ones.groupBy("owner").agg(F.expr("bit_or(shiftleft(1L, int(place - 1)))").alias("bits"))
    nth = F.row_number().over(Window.partitionBy("owner").orderBy("place"))
    met = top_ones.withColumn("nth", nth).where(F.col("nth") >= least).select("owner", "member", F.lit(0).alias("counted"))
    leads = durable(placed.where("place IS NULL").select("owner", "member", F.lit(1).alias("counted")).union(met))
    pairs = leads.select(F.col("owner").alias("a"), "member", "counted").join(leads.select(F.col("owner").alias("b"), "member"), "member").where("a < b")
    shared = pairs.groupBy("a", "b").agg(F.sum("counted").alias("n"))
    both = shared.join(bits.select(F.col("owner").alias("a"), F.col("bits").alias("bits_a")), "a", "left").join(
        bits.select(F.col("owner").alias("b"), F.col("bits").alias("bits_b")), "b", "left"
    )
    together = F.col("n") + F.coalesce(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))), F.lit(0))
    return both.select("a", "b", together.alias("together")).where(F.col("together") >= least)


def teacher_recommendations(spark: SparkSession, data_dir: Sources, n: int = 5, least_together: int = 3) -> DataFrame:
    """For each teacher the ``n`` others that share most of their visitors, by cosine similarity."""
    audience = durable(visits_of_clients(spark, data_dir).select("teacher", F.col("visitor_id").alias("member")).distinct())
    # Numbers in name order stand for the teachers: pairs are many, and numbers are short and quick to compare.
    teachers = durable(with_positions(audience.groupBy("teacher").agg(F.count("*").alias("size")), [F.col("teacher")], "owner"))
    pairs = overlapping_sets(audience.join(teachers, "teacher").select("owner", "member"), least_together)
    scored = (
        pairs.join(teachers.select(F.col("owner").alias("a"), F.col("size").alias("size_a")), "a")
        .join(teachers.select(F.col("owner").alias("b"), F.col("size").alias("size_b")), "b")
        .withColumn("score", F.round(F.col("together") / F.sqrt(F.col("size_a") * F.col("size_b")), 6))
    )
    ways = F.array(F.struct(F.col("a").alias("one"), F.col("b").alias("another")), F.struct(F.col("b").alias("one"), F.col("a").alias("another")))
    both = scored.select(F.inline(ways), "together", "score")
    ranked = top_n_per_group(both, ["one"], [F.desc("score"), F.desc("together"), F.asc("another")], n)
    named = ranked.join(teachers.select(F.col("owner").alias("one"), "teacher"), "one").join(
        teachers.select(F.col("owner").alias("another"), F.col("teacher").alias("other")), "another"
    )
    return named.select("teacher", "pos", "other", "together", "score")
