"""Jobs over the web access log and the IP range rules: where do hits come from?

Every job reads ``access_lines`` and/or ``ip_rules`` from the data folder it
is given.  Accepted lines are one per distinct ``seq_no`` whose IP converts to
a number; the province is that of the valid rule containing the number, or
'未知' ("unknown").  Rules are validated first: short, non-numeric, reversed
and overlapping rules are dropped, so each address matches at most one rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlog.functions.fields import split_fields
from lumenlog.functions.timeutil import utc_day, utc_hour
from lumenlog.operators.access import accepted_lines, distinct_lines, parse_access
from lumenlog.operators.linkrank import pagerank
from lumenlog.operators.ranges import UNKNOWN, lookup, merge_adjacent, network_blocks, rejected_rules, sorted_out_rules, valid_rules
from lumenlog.operators.ranking import count_by, top_n_per_group, with_previous
from lumenlog.operators.sessions import sessionize
from lumenlog.session import durable, scratch_path
from lumenlog.sources.tables import Sources, read_table


def located_lines(access_lines: DataFrame, ip_rules: DataFrame, *cols: str) -> DataFrame:
    """Accepted lines with ``seq_no, ip_num, *cols, province``."""
    rules, plan = valid_rules(ip_rules)
    return lookup(accepted_lines(access_lines, *cols), rules, plan)


def _located(spark: SparkSession, data_dir: Sources, *cols: str) -> DataFrame:
    return located_lines(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ip_rules"), *cols)


# ---------------------------------------------------------------- rules


def load_ip_rules(spark: SparkSession, data_dir: Sources, quarantine_path: str | None = None) -> DataFrame:
    """Valid, disjoint rules: ``start_num, end_num, province``.

    Rejected rule lines are written to a quarantine with their reason.
    """
    rules, rejected = sorted_out_rules(read_table(spark, data_dir, "ip_rules"))
    rejected.write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "ip-rule-quarantine"))
    return rules


def rejected_ip_rules(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Rule lines that validation rejects, one per distinct text, with the reason."""
    return rejected_rules(read_table(spark, data_dir, "ip_rules"))


def ip_rules_merge_adjacent(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Valid rules with touching same-province ranges merged into one."""
    rules, _ = valid_rules(read_table(spark, data_dir, "ip_rules"))
    return merge_adjacent(rules)


# ---------------------------------------------------------------- parsing


def parse_access_line(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Every raw line (replays included) split into typed fields."""
    parsed = parse_access(read_table(spark, data_dir, "access_lines"))
    return parsed.select("seq_no", "event_time", "ip", "ip_num", "host", "path", "agent", "referer")


def ip_to_number(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Each distinct line's IP text and its number (null when it does not convert)."""
    parsed = parse_access(read_table(spark, data_dir, "access_lines"))
    return distinct_lines(parsed, "ip", "ip_num")


def access_line_rejects(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Distinct lines that cannot be located, counted by reason."""
    parsed = parse_access(read_table(spark, data_dir, "access_lines"))
    bad = distinct_lines(parsed, "reason").where(F.col("reason").isNotNull())
    return count_by(bad, "reason", name="lines")


# ---------------------------------------------------------------- location


def ip_range_lookup(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Every accepted line with its IP, number and province."""
    return _located(spark, data_dir, "ip").select("seq_no", "ip", "ip_num", "province")


def province_hit_counts_frame(access_lines: DataFrame, ip_rules: DataFrame) -> DataFrame:
    """Accepted lines per province, '未知' included."""
    return count_by(located_lines(access_lines, ip_rules), "province")


def province_hit_counts(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Accepted lines per province, '未知' included."""
    return province_hit_counts_frame(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ip_rules"))


def unknown_ip_blocks(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Unlocated hits and distinct addresses per /16 block (first two octets)."""
    unknown = _located(spark, data_dir).where(F.col("province") == F.lit(UNKNOWN))
    return unknown.groupBy(F.shiftright("ip_num", 16).alias("block")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_num").alias("ips")
    )


def province_distinct_ips(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Exact hits and distinct addresses per province."""
    return _located(spark, data_dir).groupBy("province").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_num").alias("ips")
    )


def approx_distinct_ips_per_province(spark: SparkSession, data_dir: Sources, lg_registers: int = 14) -> DataFrame:
    """Exact hits and a HyperLogLog estimate of distinct addresses per province."""
    return _located(spark, data_dir).groupBy("province").agg(
        F.count(F.lit(1)).alias("hits"), F.hll_sketch_estimate(F.hll_sketch_agg("ip_num", lg_registers)).cast("double").alias("approx_ips")
    )


def province_top_ips(spark: SparkSession, data_dir: Sources, n: int = 10) -> DataFrame:
    """The n busiest addresses of each province."""
    counts = _located(spark, data_dir).groupBy("province", "ip_num").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(counts, ["province"], [F.desc("hits"), F.asc("ip_num")], n)
    return ranked.select("province", "ip_num", "hits", "pos")


def province_top_paths(spark: SparkSession, data_dir: Sources, n: int = 5) -> DataFrame:
    """The n most requested paths (queries included) of each province."""
    lines = _located(spark, data_dir, "path").where(F.col("path").isNotNull())
    counts = lines.groupBy("province", "path").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_n_per_group(counts, ["province"], [F.desc("hits"), F.asc("path")], n)
    return ranked.select("province", "path", "hits", "pos")


def province_hourly_hits(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Hits per province per UTC hour of event time (late arrivals count when they happened)."""
    lines = _located(spark, data_dir, "event_time").where(F.col("event_time").isNotNull())
    return lines.groupBy("province", utc_hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def sampled_province_shares(spark: SparkSession, data_dir: Sources, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimate each province's share of hits from a random sample of lines.

    The sample is a Bernoulli draw keyed by a seeded hash of ``seq_no``, so
    every copy of a replayed line is drawn or skipped together and the sample
    is taken before any shuffle.  Besides the share, the estimated total hits
    and a 95% normal-approximation interval of the share are returned.
    """
    lines = read_table(spark, data_dir, "access_lines")
    unit = (F.xxhash64(F.col("seq_no"), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))) / F.lit(float(1 << 52))
    sample = lines.where(unit < F.lit(fraction))
    counts = count_by(located_lines(sample, read_table(spark, data_dir, "ip_rules")), "province", name="sample_hits")
    total = F.sum("sample_hits").over(Window.partitionBy())
    share = F.col("sample_hits") / total
    half = F.lit(1.96) * F.sqrt(share * (F.lit(1.0) - share) / total)
    return counts.select(
        "province",
        "sample_hits",
        share.alias("share"),
        (F.col("sample_hits") / F.lit(fraction)).alias("est_hits"),
        F.greatest(share - half, F.lit(0.0)).alias("share_low"),
        F.least(share + half, F.lit(1.0)).alias("share_high"),
    )


# ---------------------------------------------------------------- sessions and links


def ip_sessions(spark: SparkSession, data_dir: Sources, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per address split by more than 30 minutes of inactivity."""
    lines = accepted_lines(read_table(spark, data_dir, "access_lines"), "event_time")
    return sessionize(lines.where(F.col("event_time").isNotNull()), "ip_num", "event_time", gap_seconds)


def referer_edges(access_lines: DataFrame) -> DataFrame:
    """Distinct (referer host -> host) links, self links dropped."""
    f = split_fields(F.col("line"), "|")
    lines = access_lines.select("seq_no", F.size(f).alias("_n"), F.get(f, 2).alias("host"), F.get(f, 5).alias("ref"))
    lines = lines.where(F.col("_n") >= 6).dropDuplicates(["seq_no"])
    # the referer host is the text after the first '://' up to the next '/'
    after = F.get(F.split(F.col("ref"), "://", 2), 1)
    src = F.substring_index(after, "/", 1)
    edges = lines.where(F.col("ref").contains("://")).select(src.alias("src"), F.col("host").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def referer_host_rank(spark: SparkSession, data_dir: Sources, iterations: int = 20) -> DataFrame:
    """PageRank of hosts over referer-to-host links (20 iterations, damping 0.85)."""
    edges = referer_edges(read_table(spark, data_dir, "access_lines"))
    return pagerank(edges, iterations).select(F.col("node").alias("host"), "rank")


# ---------------------------------------------------------------- curated table


CURATED_COLUMNS = ["seq_no", "event_time", "day", "ip", "ip_num", "province", "host", "path", "agent", "referer"]

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("ip_num", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def curate_frames(access_lines: DataFrame, ip_rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (curated rows, quarantined rows).

    Curated: one row per accepted line with a valid event time, located.
    Quarantine: one row per distinct rejected or timeless line with its raw
    text and reason (``no_ip_field``, ``bad_ip`` or ``no_time``).
    """
    parsed = parse_access(access_lines, "line")
    reason = F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit("no_time")))
    parsed = parsed.withColumn("reason", reason)
    keep = ["ip_num", "event_time", "ip", "host", "path", "agent", "referer"]
    # de-duplicate first, then split good from bad, so each line is parsed once
    unique = distinct_lines(parsed, *keep, "line", "reason")
    good = unique.where(F.col("reason").isNull()).select("seq_no", *keep)
    rules, plan = valid_rules(ip_rules)
    curated = lookup(good, rules, plan).withColumn("day", utc_day("event_time"))
    quarantine = unique.where(F.col("reason").isNotNull()).select("seq_no", "line", "reason")
    return curated.select(*CURATED_COLUMNS), quarantine


def write_curated(curated: DataFrame, table_path: str) -> None:
    """Write curated rows partitioned by day, replacing only the days present."""
    # the hint gathers each day in few tasks and still splits large days
    (
        curated.hint("rebalance", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def access_log_curate(spark: SparkSession, data_dir: Sources, out_path: str | None = None) -> DataFrame:
    """Curate raw lines into a day-partitioned table with a quarantine; read the table back."""
    root = out_path or scratch_path(spark, "access-curated")
    curated, quarantine = curate_frames(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ip_rules"))
    write_curated(curated, f"{root}/table")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{root}/table").select(*CURATED_COLUMNS)


# ---------------------------------------------------------------- files for searches


def access_log_layout(
    spark: SparkSession, data_dir: Sources, path: str | None = None, files: int = 64, steps: int = 256
) -> DataFrame:
    """Store the curated log so that a search by address or by time reads few files; return what each holds.

    Rows are filed along a Z curve.  Address and time are each cut into
    ``steps`` parts with about as many rows, and the bits of the two part
    numbers alternate in the sort key.  So each file covers a narrow range of
    both, and Parquet's statistics let a filter on either skip the others.
    """
    path = path or scratch_path(spark, "access-layout")
    curated = durable(curate_frames(read_table(spark, data_dir, "access_lines"), read_table(spark, data_dir, "ip_rules"))[0])
    cuts = [i / steps for i in range(1, steps)]
    time = F.unix_micros("event_time")
    at = lambda c: F.percentile_approx(c, F.lit(cuts), F.lit(10_000))
    bounds = curated.agg(at("ip_num"), at(time)).first()
    bits = (steps - 1).bit_length()

    address, moment = (position(v, b or []) for v, b in zip((F.col("ip_num"), time), bounds))
    key = sum(
        (F.shiftright(x, i).bitwiseAND(F.lit(1)) * F.lit(1 << (2 * i + shift)) for i in range(bits) for shift, x in enumerate((moment, address))),
        F.lit(0),
    )
    ordered = curated.withColumn("_z", key).repartitionByRange(files, "_z", "ip_num", "event_time", "seq_no").sortWithinPartitions("_z", "ip_num")
    ordered.drop("_z").write.mode("overwrite").parquet(path)
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    return spark.read.parquet(path).groupBy(name.alias("file")).agg(
        F.count("*").alias("lines"),
        F.min("ip_num").alias("first_ip_num"),
        F.max("ip_num").alias("last_ip_num"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def position(value: Column, ends: list[int]) -> Column:
    """How many of the sorted ``ends`` are at most ``value``."""
    return F.size(F.filter(F.lit(ends).cast("array<long>"), lambda e: e <= value))


IPV4_LAST = 4294967295  # 255.255.255.255 as a number


def ipv4_rules(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Valid rules, cut off at the last IPv4 address."""
    rules, _ = valid_rules(read_table(spark, data_dir, "ip_rules"))
    return rules.where(F.col("start_num") <= IPV4_LAST).withColumn("end_num", F.least("end_num", F.lit(IPV4_LAST).cast("long")))


def province_cidr_blocks(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Each province's addresses as the fewest network blocks, such as ``10.0.4.0/22``."""
    blocks = network_blocks(merge_adjacent(ipv4_rules(spark, data_dir)))
    octets = [F.shiftright("start_num", s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    cidr = F.concat(F.concat_ws(".", *octets), F.lit("/"), F.col("prefix").cast("string"))
    return blocks.select(cidr.alias("cidr"), "start_num", "end_num", "province")


def ip_rules_gaps(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Address ranges of the IPv4 space that no valid rule covers.

    These are the ranges whose hits are labelled '未知' ("unknown").  One row
    per maximal uncovered range: ``start_num, end_num`` (closed) and ``size``.
    Each rule is paired with the end of the rule before it in start order,
    computed across partitions; the range after the last rule is added from
    one aggregate.
    """
    rules = ipv4_rules(spark, data_dir)
    paired = with_previous(rules.select("start_num", "end_num"), [F.col("start_num")], "end_num", "prev_end")
    gap_start = F.coalesce(F.col("prev_end") + F.lit(1), F.lit(0))
    inner = paired.where(F.col("start_num") > gap_start).select(
        gap_start.alias("start_num"), (F.col("start_num") - F.lit(1)).alias("end_num")
    )
    last = rules.agg(F.max("end_num").alias("_max")).select(
        F.coalesce(F.col("_max") + F.lit(1), F.lit(0)).alias("start_num"), F.lit(IPV4_LAST).cast("long").alias("end_num")
    )
    tail = last.where(F.col("start_num") <= F.col("end_num"))
    gaps = inner.unionByName(tail)
    return gaps.select("start_num", "end_num", (F.col("end_num") - F.col("start_num") + F.lit(1)).alias("size"))
