import pytest
from pyspark.sql import functions as F

from lumenlog.operators.records import parse_delimited
from lumenlog.operators.words import heavy_hitters, words_only
from lumenlog.plans import notes as N
from lumenlog.plans import notes_sql as NQ
from lumenlog.plans import people as P
from lumenlog.plans import people_sql as PQ
from tests.oracle import assert_same_rows, duck

EXACT = [
    (N.word_count, NQ.WORD_COUNT_SQL, "pos"),
    (N.word_count_sql, NQ.WORD_COUNT_SQL_VIEW_SQL, None),
    (N.word_count_text_output, NQ.WORD_COUNT_TEXT_OUTPUT_SQL, None),
    (N.explode_words, NQ.EXPLODE_WORDS_SQL, None),
    (N.word_file_frequency, NQ.WORD_FILE_FREQUENCY_SQL, None),
    (N.top_words_per_file, NQ.TOP_WORDS_PER_FILE_SQL, None),
    (P.parse_teacher_lines, PQ.PARSE_TEACHER_LINES_SQL, None),
    (P.rejected_teacher_lines, PQ.REJECTED_TEACHER_LINES_SQL, None),
    (P.teacher_filter_sort, PQ.TEACHER_FILTER_SORT_SQL, "pos"),
    (P.teacher_project_sort, PQ.TEACHER_PROJECT_SORT_SQL, "pos"),
    (P.teacher_sql_order_by, PQ.TEACHER_SQL_ORDER_BY_SQL, "pos"),
    (P.preview_teacher_rows, PQ.PREVIEW_TEACHER_ROWS_SQL, "pos"),
    (P.parse_score_lines, PQ.PARSE_SCORE_LINES_SQL, None),
    (P.format_score_records, PQ.FORMAT_SCORE_RECORDS_SQL, None),
    (P.score_sort, PQ.SCORE_SORT_SQL, "pos"),
    (P.score_sort_by_rule, PQ.SCORE_SORT_BY_RULE_SQL, None),
]


@pytest.mark.parametrize("job,sql,pos", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql, pos):
    data = request.getfixturevalue(which)
    assert_same_rows(job(spark, data), duck(data), sql, pos)


def test_word_count_sql_order_and_equality(spark, sf):
    rows = N.word_count_sql(spark, sf).collect()
    keys = [(-r.counts, r.value) for r in rows]
    assert keys == sorted(keys)
    ranked = [(r.word, r.counts) for r in N.word_count(spark, sf).collect()]
    assert ranked == [(r.value, r.counts) for r in rows]


def test_teacher_record_cases(spark):
    # made-up records, several deliberately malformed
    lines = ['1,"a",30,99', "2,,29,9", "3,c,28,98,extra", "4,d,28", "5,e,x,1", "6,f, 7,98.5", "", "7,g,30,n/a", "x,h,1,1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: (r.reason, r.id, r.name, r.age, r.fv) for r in parse_delimited(df, ",", P.TEACHER_SCHEMA, keep_line=True).collect()}
    assert got['1,"a",30,99'] == (None, 1, '"a"', 30, 99.0)
    assert got["2,,29,9"] == (None, 2, "", 29, 9.0)
    assert got["3,c,28,98,extra"][0] is None
    assert got["4,d,28"][0] == "short"
    assert got["5,e,x,1"][0] == "bad_age"
    assert got["6,f, 7,98.5"] == (None, 6, "f", 7, 98.5)
    assert got[""][0] == "short"
    assert got["7,g,30,n/a"][0] == "bad_fv"
    assert got["x,h,1,1"][0] == "bad_id"


def test_score_record_cases(spark):
    # made-up records, several deliberately malformed
    lines = ["ann 30 99", "ann 30 99 vip", "ann  30 99", "ann 30", "ann 30 99  ", "bob\t30 99", "cy 30 99999999999", "dee 30 -5"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.reason for r in parse_delimited(df, " ", P.SCORE_SCHEMA, trim_numbers=False, keep_line=True).collect()}
    assert [got[x] is None for x in lines] == [True, True, False, False, True, False, False, True]


def test_ties_under_both_rules(spark, tmp_path):
    # people made up for the test: ties on score, on age and on both, a negative score, a repeated line
    people = [("cy", 30, 50), ("ab", 30, 50), ("bo", 19, 50), ("di", 30, -4), ("ed", 19, 61), ("ab", 30, 50), ("fa", 8, -4)]
    lines = [(" ".join(map(str, p)),) for p in people] + [("gil 20",)]
    spark.createDataFrame(lines, "line string").write.parquet(str(tmp_path / "score_lines.parquet"))
    by_score = sorted(people, key=lambda p: (-p[2], p[1], p[0]))
    by_age = sorted(people, key=lambda p: (p[1], p[0], p[2]))
    assert [tuple(r) for r in P.score_sort(spark, str(tmp_path)).collect()] == [(*p, i) for i, p in enumerate(by_score, 1)]
    both = P.score_sort_by_rule(spark, str(tmp_path)).orderBy("rule", "pos").collect()
    assert [tuple(r)[1:4] for r in both] == by_age + by_score


def test_heavy_words_bounds(spark, sf):
    con = duck(sf)
    exact = dict(con.execute(NQ._WORDS + " SELECT word, counts FROM counted").fetchall())
    total = sum(exact.values())
    got = {r.word: r.est_counts for r in N.approx_heavy_words(spark, sf).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.1 * exact[w]


def test_heavy_hitters_small(spark):
    # made-up word stream: one dominant word, a few medium ones, a long tail
    words = ["a"] * 500 + ["b"] * 100 + ["c"] * 50 + [f"t{i}" for i in range(350)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_counts for r in heavy_hitters(df, 0.04).collect()}
    assert got == {"a": 500.0, "b": 100.0, "c": 50.0}


def test_words_only_counts_empty_words(spark):
    df = spark.createDataFrame([("a  b",), ("",), ("   ",), (" x",)], "line string")
    got = sorted(r.word for r in words_only(df).collect())
    assert got == ["", "", "", "a", "b", "x"]


def test_derived_key_rule_orders_like_score_then_age(spark, sf):
    both = P.score_sort_by_rule(spark, sf, rules=["score_then_age", "derived_key"]).collect()
    a = [(r.name, r.age, r.fv) for r in sorted((r for r in both if r.rule == "score_then_age"), key=lambda r: r.pos)]
    b = [(r.name, r.age, r.fv) for r in sorted((r for r in both if r.rule == "derived_key"), key=lambda r: r.pos)]
    assert a == b


def test_text_lines_round_trip(spark, tmp_out):
    from lumenlog.sources.files import read_lines, write_lines

    # made-up lines, including a carriage return, an empty line and a comma
    lines = ["(a,,3)", "x\ry", "", "plain"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    write_lines(df, "value", tmp_out + "/t")
    assert sorted(r.value for r in read_lines(spark, tmp_out + "/t").collect()) == sorted(lines)
