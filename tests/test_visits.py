import pytest
from pyspark.sql import functions as F

from lumenlog.functions.fields import split_fields
from lumenlog.functions.urls import url_subject_teacher
from lumenlog.plans import visits as V
from lumenlog.plans import visits_sql as Q
from tests.oracle import assert_same_rows, duck

EXACT = [
    (V.parse_visit_url, Q.PARSE_VISIT_URL_SQL, None),
    (V.split_url_fields, Q.SPLIT_URL_FIELDS_SQL, None),
    (V.url_host_and_last_field, Q.URL_HOST_AND_LAST_FIELD_SQL, None),
    (V.distinct_subjects, Q.DISTINCT_SUBJECTS_SQL, None),
    (V.teacher_visit_counts, Q.TEACHER_VISIT_COUNTS_SQL, None),
    (V.subject_teacher_counts, Q.SUBJECT_TEACHER_COUNTS_SQL, None),
    (V.one_subject_counts, Q.ONE_SUBJECT_COUNTS_SQL, None),
    (V.subject_teacher_lists, Q.SUBJECT_TEACHER_LISTS_SQL, None),
    (V.subject_visit_share, Q.SUBJECT_VISIT_SHARE_SQL, None),
    (V.subject_daily_visits, Q.SUBJECT_DAILY_VISITS_SQL, None),
    (V.favorite_teacher, Q.FAVORITE_TEACHER_SQL, None),
    (V.top_k_teachers, Q.TOP_K_TEACHERS_SQL, "pos"),
    (V.teacher_visit_ranking, Q.TEACHER_VISIT_RANKING_SQL, "pos"),
    (V.top3_teachers_per_subject, Q.TOP3_TEACHERS_PER_SUBJECT_SQL, None),
    (V.top3_teachers_listed_subjects, Q.TOP3_TEACHERS_LISTED_SUBJECTS_SQL, None),
    (V.top3_teachers_nested, Q.TOP3_TEACHERS_NESTED_SQL, None),
    (V.daily_top3_teachers_per_subject, Q.DAILY_TOP3_TEACHERS_PER_SUBJECT_SQL, None),
    (V.subject_partitioned_counts, Q.SUBJECT_PARTITIONED_COUNTS_SQL, None),
    (V.visit_log_dedup, Q.VISIT_LOG_DEDUP_SQL, None),
    (V.teacher_subject_spread, Q.TEACHER_SUBJECT_SPREAD_SQL, None),
]


@pytest.mark.parametrize("job,sql,pos", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql, pos):
    data = request.getfixturevalue(which)
    assert_same_rows(job(spark, data), duck(data), sql, pos)


def test_split_edge_cases(spark):
    rows = [("a  b",), (" a",), ("a b  ",), ("",), ("   ",), ("a\tb",), ("a  \r",), (None,)]
    df = spark.createDataFrame(rows, "c string").select(split_fields(F.col("c"), " ").alias("s"))
    got = [r.s for r in df.collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], ["a", "", "\r"], None]


def test_url_edge_cases(spark):
    # made-up URLs, several deliberately malformed
    urls = ["http://a.x.org/t/", "http://Php.x.org/t?q=1", "http://a.x.org", "plain", "http://", "", "http://x:8080/c/t"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    s, t, ok = url_subject_teacher(F.col("url"))
    got = [tuple(r) for r in df.select(s, t, ok).collect()]
    assert got == [
        ("a", "t", True),
        ("Php", "t?q=1", True),
        ("a", "a.x.org", True),
        (None, None, False),
        (None, None, False),
        (None, None, False),
        ("x:8080", "t", True),
    ]


def test_top3_tie_break_and_small_groups(spark, tmp_path):
    # counts a=5, b=3, c=3, d=3 in subject s; a group of two in subject u
    urls = ["http://s.x/a"] * 5 + ["http://s.x/b"] * 3 + ["http://s.x/c"] * 3 + ["http://s.x/d"] * 3
    urls += ["http://u.x/p", "http://u.x/q"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(0, urls[0])]  # one replay of visit 0
    df = spark.createDataFrame(rows, "visit_id long, url string")
    df = df.withColumn("visited_at", F.lit(None).cast("timestamp")).withColumn("received_at", F.current_timestamp())
    df.write.parquet(str(tmp_path / "visit_log.parquet"))
    got = [tuple(r) for r in V.top3_teachers_per_subject(spark, str(tmp_path)).orderBy("subject", "pos").collect()]
    assert got == [("s", "a", 5, 1), ("s", "b", 3, 2), ("s", "c", 3, 3), ("u", "p", 1, 1), ("u", "q", 1, 2)]
    nested = V.top3_teachers_nested(spark, str(tmp_path)).orderBy("subject").collect()
    flat = [(r.subject, e.teacher, e.cnt, i + 1) for r in nested for i, e in enumerate(r.top)]
    assert flat == got


def test_empty_input_gives_no_favourite(spark, tmp_path):
    df = spark.createDataFrame([(1, "junk")], "visit_id long, url string")
    df.write.parquet(str(tmp_path / "visit_log.parquet"))
    assert V.favorite_teacher(spark, str(tmp_path)).collect() == []


def test_approximations_within_bounds(spark, sf):
    approx = {r.subject: r for r in V.approx_distinct_teachers_per_subject(spark, sf).collect()}
    con = duck(sf)
    exact = dict(con.execute(Q._VISITS + " SELECT subject, count(DISTINCT teacher) FROM visits GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    for s, n in exact.items():
        assert abs(approx[s].approx_teachers - n) <= 0.05 * n
    counts = con.execute(Q._VISITS + " SELECT subject, list(cnt ORDER BY cnt) FROM st GROUP BY 1").fetchall()
    quant = {r.subject: r for r in V.approx_teacher_visit_quantiles(spark, sf).collect()}
    for subject, values in counts:
        n = len(values)
        r = quant[subject]
        assert r.teachers == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            import math

            target = math.ceil(p * n)
            slack = max(1, 0.01 * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(i - target) <= slack for i in ok), (subject, p, got)


def test_ranking_plan_has_group_limit(spark, sf):
    plan = V.top3_teachers_per_subject(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_forecast_matches_pandas_brute_force(spark, sf):
    import pandas as pd

    got = {r.subject: r for r in V.subject_visit_forecast(spark, sf).collect()}
    daily = V.daily_subject_visits(V._visits(spark, sf, "visited_at")).toPandas()
    last = daily["day"].max()
    for subject, g in daily.groupby("subject"):
        g = g.set_index("day").sort_index()
        full = pd.date_range(g.index.min(), last, freq="D").date
        assert list(g.index) == list(full)
        y = g["visits"].astype(float).values
        t = [(d - last).days for d in g.index]
        tr = [(ti, yi) for ti, yi in zip(t, y) if ti > -14]
        n = len(tr)
        st = sum(a for a, _ in tr)
        sy = sum(b for _, b in tr)
        sty = sum(a * b for a, b in tr)
        stt = sum(a * a for a, _ in tr)
        den = n * stt - st * st
        slope = (n * sty - st * sy) / den if den else 0.0
        lv = [(a, b) for a, b in tr if a > -7]
        level = sum(b for _, b in lv) / len(lv)
        level_t = sum(a for a, _ in lv) / len(lv)
        want = max(0.0, level + slope * (1 - level_t))
        assert abs(got[subject].forecast_visits - want) < 1e-9
        assert got[subject].forecast_day == last + pd.Timedelta(days=1)
