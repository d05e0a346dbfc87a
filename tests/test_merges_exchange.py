import uuid

from lumenlog.operators.upsert import MergedCounts
from lumenlog.plans import access_sql, merges, visits_sql
from tests.oracle import assert_same_rows, duck

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_subject_teacher_upsert_equals_counts(spark, sf, tmp_out):
    assert_same_rows(merges.subject_teacher_counts_upsert(spark, sf, tmp_out), duck(sf), visits_sql.SUBJECT_TEACHER_COUNTS_SQL)


def test_province_daily_upsert_matches(spark, odd_dir, tmp_out):
    assert_same_rows(merges.province_daily_counts_upsert(spark, odd_dir, tmp_out), duck(odd_dir), access_sql.PROVINCE_DAILY_COUNTS_SQL)


def test_remerging_a_batch_is_a_no_op(spark, tmp_out):
    table = MergedCounts(spark, tmp_out, ["k"], "id")
    day1 = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "b")], "id long, k string")
    day2 = spark.createDataFrame([(3, "b"), (4, "b"), (5, "c")], "id long, k string")
    table.merge("2026-03-01", day1)
    table.merge("2026-03-02", day2)
    want = {"a": 2, "b": 2, "c": 1}
    assert {r.k: r.cnt for r in table.current().collect()} == want
    table.merge("2026-03-02", day2)
    table.merge("2026-03-01", day1)
    assert {r.k: r.cnt for r in table.current().collect()} == want


def test_late_and_changed_batches(spark, tmp_out):
    table = MergedCounts(spark, tmp_out, ["k"], "id", compact_every=2)
    rows = lambda *ids: spark.createDataFrame([(i, "a") for i in ids], "id long, k string")
    table.merge("2026-03-02", rows(1, 2))
    table.merge("2026-03-01", rows(1))
    assert table.current().first().cnt == 2
    table.merge("2026-03-01", rows(1, 3))
    assert table.current().first().cnt == 3
    table.merge("2026-03-02", rows(1, 2, 4))
    assert table.current().first().cnt == 4


def test_an_id_dropped_by_its_first_batch_stays_with_the_next(spark, tmp_out):
    rows = lambda *pairs: spark.createDataFrame([(i, "a", b) for i, b in pairs], "id long, k string, batch string")
    for compact_every in (1, 7):
        for load in (True, False):
            table = MergedCounts(spark, f"{tmp_out}/{compact_every}{load}", ["k"], "id", compact_every=compact_every)
            first, second = rows((1, "2026-03-01"), (2, "2026-03-01")), rows((2, "2026-03-02"), (3, "2026-03-02"))
            if load:
                table.load(first.union(second), "batch")
            else:
                table.merge("2026-03-01", first)
                table.merge("2026-03-02", second)
            assert table.current().first().cnt == 3
            table.merge("2026-03-01", rows((1, "")))
            assert table.current().first().cnt == 3
