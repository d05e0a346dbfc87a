import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenlog.functions.ip import ip_to_number
from lumenlog.functions.timeutil import compact_utc_timestamp
from lumenlog.operators.linkrank import pagerank
from lumenlog.operators.ranges import UNKNOWN, lookup, valid_rules
from lumenlog.operators.sessions import sessionize
from lumenlog.plans import access as A
from lumenlog.plans import access_sql as Q
from tests.oracle import assert_same_rows, duck

EXACT = [
    (A.load_ip_rules, Q.LOAD_IP_RULES_SQL),
    (A.rejected_ip_rules, Q.REJECTED_IP_RULES_SQL),
    (A.ip_rules_merge_adjacent, Q.IP_RULES_MERGE_ADJACENT_SQL),
    (A.parse_access_line, Q.PARSE_ACCESS_LINE_SQL),
    (A.ip_to_number, Q.IP_TO_NUMBER_SQL),
    (A.access_line_rejects, Q.ACCESS_LINE_REJECTS_SQL),
    (A.ip_range_lookup, Q.IP_RANGE_LOOKUP_SQL),
    (A.province_hit_counts, Q.PROVINCE_HIT_COUNTS_SQL),
    (A.unknown_ip_blocks, Q.UNKNOWN_IP_BLOCKS_SQL),
    (A.province_distinct_ips, Q.PROVINCE_DISTINCT_IPS_SQL),
    (A.province_top_ips, Q.PROVINCE_TOP_IPS_SQL),
    (A.province_top_paths, Q.PROVINCE_TOP_PATHS_SQL),
    (A.province_hourly_hits, Q.PROVINCE_HOURLY_HITS_SQL),
    (A.ip_sessions, Q.IP_SESSIONS_SQL),
    (A.access_log_curate, Q.ACCESS_LOG_CURATE_SQL),
    (A.ip_rules_gaps, Q.IP_RULES_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert_same_rows(job(spark, data), duck(data), sql)


def test_ip_fold_edge_cases(spark):
    # made-up addresses, several deliberately malformed
    cases = {
        "0.0.0.0": 0,
        "255.255.255.255": 4294967295,
        "1.2.3": 66051,
        "1.1.1.256": 16843008,
        "1.2.3.4.": 16909060,
        "10.20.30.40": 169090600,
        "1..2.3": None,
        " 1.2.3.4": None,
        "::1": None,
        "-": None,
        "": None,
        "...": None,
        "99999999999999999999.1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ip_to_number("ip").alias("n")).collect()}
    assert got == cases


def test_compact_time(spark):
    df = spark.createDataFrame(
        [("20260301132334820",), ("20261301132334820",), ("20260230000000000",), ("20260301132360000",), ("2026030113233482",), ("20260301T132334",)],
        "s string",
    )
    got = [r.t for r in df.select(compact_utc_timestamp("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 13, 23, 34, 820000)
    assert got[1:] == [None] * 5


def _rules(spark, triples):
    # made-up rule lines with the start, end and province in fields 3, 4 and 7
    lines = [f"a|b|{s}|{e}|c|d|{p}|x" for s, e, p in triples]
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_range_edges_and_buckets(spark):
    rules, plan = valid_rules(_rules(spark, [(10, 20, "A"), (21, 21, "B"), (65530, 65540, "C")]))
    pts = spark.createDataFrame([(x,) for x in [10, 20, 21, 65535, 65536, 9, 22, 65541]], "ip_num long")
    got = {r.ip_num: r.province for r in lookup(pts, rules, plan).collect()}
    assert got == {10: "A", 20: "A", 21: "B", 65535: "C", 65536: "C", 9: UNKNOWN, 22: UNKNOWN, 65541: UNKNOWN}


def test_overlaps_invalidate_both_rules(spark):
    rules, _ = valid_rules(_rules(spark, [(10, 20, "A"), (15, 30, "B"), (40, 50, "C"), (40, 50, "C"), (60, 70, "D")]))
    got = sorted(tuple(r) for r in rules.collect())
    assert got == [(40, 50, "C"), (60, 70, "D")]


def test_no_rules_means_unknown(spark):
    empty = spark.createDataFrame([], "line string")
    rules, plan = valid_rules(empty)
    pts = spark.createDataFrame([(5,)], "ip_num long")
    assert [r.province for r in lookup(pts, rules, plan).collect()] == [UNKNOWN]


def test_lookup_keeps_row_count_and_matches_between_join(spark, sf):
    located = A.ip_range_lookup(spark, sf)
    accepted = A.ip_to_number(spark, sf).where(F.col("ip_num").isNotNull())
    assert located.count() == accepted.count()
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for key in range(6):
        t = base
        for _ in range(rnd.randint(1, 60)):
            t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 3000, 7200, 86400]))
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k long, ts timestamp")
    got = sorted(tuple(r) for r in sessionize(df, "k", "ts", 1800).collect())
    want = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        hits = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((key, start, prev, hits))
                start, hits = t, 0
            prev = t
            hits += 1
        want.append((key, start, prev, hits))
    assert got == sorted(want)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c"), ("c", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.rank for r in pagerank(df, 20).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {u: [v for s, v in edges if s == u] for u in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        dangling = sum(r[idx[u]] for u in nodes if not out[u])
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for u in nodes:
            for v in out[u]:
                new[idx[v]] += 0.85 * r[idx[u]] / len(out[u])
        r = new
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_approx_distinct_ips_within_bounds(spark, sf):
    approx = {r.province: r for r in A.approx_distinct_ips_per_province(spark, sf).collect()}
    exact = {r.province: r for r in A.province_distinct_ips(spark, sf).collect()}
    assert set(approx) == set(exact)
    for p, e in exact.items():
        assert approx[p].hits == e.hits
        assert abs(approx[p].approx_ips - e.ips) <= 0.05 * e.ips


def test_sampled_shares_sum_to_one(spark, sf):
    rows = A.sampled_province_shares(spark, sf, fraction=0.2).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert all(r.share_low <= r.share <= r.share_high for r in rows)


def test_curate_rerun_replaces(spark, sf, tmp_out):
    first = A.access_log_curate(spark, sf, tmp_out).count()
    second = A.access_log_curate(spark, sf, tmp_out).count()
    assert first == second
    q = spark.read.parquet(f"{tmp_out}/quarantine")
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"no_ip_field", "bad_ip", "no_time"}


def test_referer_edges_take_host_after_first_scheme(spark):
    # made-up log lines: time|ip|host|path|agent|referer
    lines = [
        (1, "t|1.1.1.1|a.org|/p|ua|http://b.org/x?u=http://c.org/y"),
        (2, "t|1.1.1.1|a.org|/p|ua|https://b.org"),
        (3, "t|1.1.1.1|b.org|/p|ua|http://b.org/self"),
        (4, "t|1.1.1.1|c.org|/p|ua|-"),
        (5, "t|1.1.1.1|c.org|/p|ua"),
        (6, "t|1.1.1.1|d.org|/p|ua|ftp://B.org:21/z"),
        (6, "t|1.1.1.1|d.org|/p|ua|ftp://B.org:21/z"),
    ]
    df = spark.createDataFrame(lines, "seq_no long, line string")
    got = sorted(tuple(r) for r in A.referer_edges(df).collect())
    assert got == [("B.org:21", "d.org"), ("b.org", "a.org")]


def test_gaps_of_small_rule_set(spark, tmp_path):
    # made-up rule lines: two touching ranges and one after a gap
    lines = [f"a|b|{s}|{e}|c|d|{p}" for s, e, p in [(10, 20, "A"), (21, 30, "B"), (40, 50, "C")]]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "ip_rules.parquet"))
    got = sorted(tuple(r) for r in A.ip_rules_gaps(spark, str(tmp_path)).collect())
    assert got == [(0, 9, 10), (31, 39, 9), (51, 4294967295, 4294967245)]
