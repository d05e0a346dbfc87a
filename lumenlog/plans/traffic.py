"""Jobs that watch site traffic: peaks, anomalies, where sessions come from, delivery delays.

Each job reads its tables from the data folder it is given.  Accepted lines and
provinces are those of ``lumenlog.plans.access``.  Events are summed up per
slice of time before they are put in order, so that a crawler's lines are never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.functions.timeutil import compact_utc_timestamp, utc_day
from lumenlog.operators.access import accepted_lines
from lumenlog.operators.ranges import UNKNOWN, lookup, valid_rules
from lumenlog.operators.ranking import count_by
from lumenlog.plans.access import located_lines, province_hit_counts, province_hourly_hits
from lumenlog.session import durable
from lumenlog.sources.tables import Sources, read_table


def province_user_activity(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Registered users and hits per province; users without a city count as '未知'."""
    city = F.coalesce("city", F.lit(UNKNOWN)).alias("province")
    users = count_by(read_table(spark, data_dir, "user_rows").select(city), "province", name="users")
    both = users.join(province_hit_counts(spark, data_dir), "province", "full")
    counts = both.select("province", F.coalesce("users", F.lit(0)).alias("users"), F.coalesce("cnt", F.lit(0)).alias("hits"))
    return counts.withColumn("hits_per_user", F.try_divide("hits", "users"))


def province_service_quality(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Failed requests and bytes sent per province; lines without a result count as hits only."""
    lines = located_lines(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ip_rules"))
    results = read_table(spark, data_dir, "access_results").select("seq_no", "status", "sent_bytes")
    status = F.col("status")
    counts = lines.join(results, "seq_no", "left").groupBy("province").agg(
        F.count("*").alias("hits"),
        F.count("status").alias("answered"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599) | (status == 0)).alias("server_errors"),
        F.coalesce(F.sum(F.col("sent_bytes").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("sent_bytes"),
    )
    rate = F.try_divide(F.col("client_errors") + F.col("server_errors"), F.col("answered")).alias("error_rate")
    return counts.select("province", "hits", "answered", "client_errors", "server_errors", rate, "sent_bytes")


def referer_host(referer: str) -> Column:
    """The host a referer names: its text between the first ``://`` and the next ``/``."""
    return F.substring_index(F.get(F.split(referer, "://", 2), 1), "/", 1)


def province_referer_sessions(spark: SparkSession, data_dir: Sources, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per province and referring host, for sessions that begin with a click from another host."""
    gap = gap_seconds * 1_000_000
    lines = accepted_lines(read_table(spark, data_dir, "access_lines"), "event_time", "host", "referer")
    source = referer_host("referer")
    external = F.when((source != "") & (source != F.col("host")), source)
    events = lines.where("event_time IS NOT NULL").select("ip_num", F.unix_micros("event_time").alias("t"), "seq_no", external.alias("source"))
    # lines of one slice share a session, so only a slice's first line can open one
    slices = events.groupBy("ip_num", F.floor(F.col("t") / gap)).agg(
        F.min(F.struct("t", "seq_no", "source")).alias("first"), F.max("t").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("ip_num").orderBy("first.t"))
    opened = slices.withColumn("before", before).where(F.col("before").isNull() | (F.col("first.t") - F.col("before") > gap))
    clicks = opened.select("ip_num", F.col("first.source").alias("referer_host")).where("referer_host IS NOT NULL")
    rules, plan = valid_rules(read_table(spark, data_dir, "ip_rules"))
    return count_by(lookup(clicks, rules, plan), "province", "referer_host", name="sessions")


def ip_request_peaks(spark: SparkSession, data_dir: Sources, seconds: int = 600) -> DataFrame:
    """Each address's hits, and the most that fall into any ten minutes, with their earliest start."""
    width = seconds * 1_000_000
    lines = accepted_lines(read_table(spark, data_dir, "access_lines"), "event_time").where("event_time IS NOT NULL")
    hits = lines.groupBy("ip_num", F.unix_micros("event_time").alias("t")).agg(F.count("*").alias("n"))
    own = F.floor(F.col("t") / width)
    # a window that starts in one slice ends in the next at the latest
    seen = hits.withColumn("own", own).withColumn("slice", F.explode(F.array("own", F.col("own") - 1)))
    ahead = Window.partitionBy("ip_num", "slice").orderBy("t").rangeBetween(0, width - 1)
    starts = seen.withColumn("within", F.sum("n").over(ahead)).where("own = slice")
    peak = F.max(F.struct("within", F.negative("t").alias("back"))).alias("peak")
    return starts.groupBy("ip_num").agg(F.sum("n").alias("hits"), peak).select(
        "ip_num", "hits", F.col("peak.within").alias("peak_hits"), F.timestamp_micros(-F.col("peak.back")).alias("peak_start")
    )


def squared(name: str) -> Column:
    """The square of a count; it may exceed 64 bits."""
    return F.col(name).cast("decimal(19,0)") * F.col(name).cast("decimal(19,0)")


def province_traffic_anomalies(spark: SparkSession, data_dir: Sources, least_score: float = 3.0) -> DataFrame:
    """Hours in which a province's hits are far from its mean for that hour of the day.

    The mean and deviation cover every day of the log, days without hits too.
    """
    hour_us = 3_600_000_000
    hourly = durable(province_hourly_hits(spark, data_dir).withColumn("day", utc_day("hour")))
    first, last = hourly.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0
    clock = F.pmod(F.floor(F.unix_micros("hour") / hour_us), F.lit(24))
    hourly = hourly.withColumn("clock", clock)
    usual = hourly.groupBy("province", "clock").agg(F.sum("hits").alias("s"), F.sum(squared("hits")).alias("ss"))
    usual = usual.select(
        "province",
        "clock",
        (F.col("s") / days).alias("expected"),
        F.greatest(F.sqrt(F.col("ss") * days - squared("s")) / days, F.lit(1.0)).alias("spread"),
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"),
    )
    hits = F.coalesce("hits", F.lit(0)).alias("hits")
    start = F.timestamp_micros((F.unix_date("day").cast("long") * 24 + F.col("clock")) * hour_us)
    scored = usual.join(hourly.drop("hour"), ["province", "clock", "day"], "left").select(
        "province", start.alias("hour"), hits, "expected", F.round((F.coalesce("hits", F.lit(0)) - F.col("expected")) / F.col("spread"), 6).alias("score")
    )
    return scored.where(F.abs("score") >= least_score)


def delivery_delays(spark: SparkSession, data_dir: Sources, late_seconds: int = 7200) -> DataFrame:
    """How many rows of each day's deliveries are replays, untimed or late, and the 99% delay."""
    visits = read_table(spark, data_dir, "visit_log").select(
        F.lit("visit_log").alias("source"), F.col("visit_id").alias("id"), "received_at", F.col("visited_at").alias("at")
    )
    lines = read_table(spark, data_dir, "access_lines").select(
        F.lit("access_lines").alias("source"), F.col("seq_no").alias("id"), "received_at", compact_utc_timestamp(F.substring_index("line", "|", 1)).alias("at")
    )
    delay = F.unix_micros("received_at") - F.unix_micros("at")
    rows = visits.union(lines).select("source", "id", utc_day("received_at").alias("arrival_day"), delay.alias("delay"))
    ids = rows.groupBy("source", "arrival_day", "id").agg(F.count("*").alias("rows"), F.min("delay").alias("delay"))
    # whole seconds keep the order of delays, and there are few different ones
    by_delay = ids.groupBy("source", "arrival_day", F.floor(F.col("delay") / 1_000_000).alias("s")).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("ids"),
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") > late_seconds * 1_000_000).alias("late"),
    )
    day = Window.partitionBy("source", "arrival_day")
    reached = F.sum("timed").over(day.orderBy("s")) * 100 >= F.sum("timed").over(day) * 99
    return by_delay.withColumn("reached", reached).groupBy("source", "arrival_day").agg(
        F.sum("rows").alias("deliveries"),
        (F.sum("rows") - F.sum("ids")).alias("replays"),
        (F.sum("ids") - F.sum("timed")).alias("untimed"),
        F.sum("late").alias("late"),
        F.min(F.when(F.col("reached"), F.col("s"))).alias("p99_delay_s"),
    )


def referer_click_paths(spark: SparkSession, data_dir: Sources, slice_hours: int = 6) -> DataFrame:
    """The earlier request that each click probably came from.

    That is the same address's latest earlier line on the host that the referer
    names.  Lines of an address and host are put in order per slice of time,
    and each slice hands its last line on, so a crawler fills many tasks.
    """
    lines = accepted_lines(read_table(spark, data_dir, "access_lines"), "event_time", "host", "path", "referer")
    timed = lines.where("event_time IS NOT NULL").select("*", F.unix_micros("event_time").alias("t"))
    source = referer_host("referer")
    # Each line can be an origin on its own host, and a click on its referer's; as a click it comes first.
    roles = F.array(
        F.struct(source.alias("on"), F.lit(0).alias("role"), F.lit(None).cast("struct<seq_no: long, path: string>").alias("origin")),
        F.struct(F.col("host").alias("on"), F.lit(1).alias("role"), F.struct("seq_no", "path").alias("origin")),
    )
    events = timed.select("ip_num", "seq_no", "t", F.floor(F.col("t") / (slice_hours * 3_600_000_000)).alias("slice"), F.inline(roles))
    events = durable(events.where(F.col("on") != ""))
    order = Window.partitionBy("ip_num", "on", "slice").orderBy("t", "seq_no", "role")
    clicks = events.withColumn("near", F.last("origin", ignorenulls=True).over(order)).where("role = 0")
    slices = events.groupBy("ip_num", "on", "slice").agg(F.max_by("origin", F.when(F.col("role") == 1, F.struct("t", "seq_no"))).alias("last"))
    before = Window.partitionBy("ip_num", "on").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("ip_num", "on", "slice", F.last("last", ignorenulls=True).over(before).alias("far"))
    origin = F.coalesce("near", "far")
    return clicks.join(carried, ["ip_num", "on", "slice"]).select(
        "seq_no", "ip_num", F.col("on").alias("referer_host"), origin["seq_no"].alias("origin_seq_no"), origin["path"].alias("origin_path")
    )
