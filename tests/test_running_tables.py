"""Running tables of the streaming jobs, on small made-up visits."""

from datetime import datetime, timedelta

from lumenlog.sources.tables import VISIT_LOG_SCHEMA
from lumenlog.streaming import visits as V
from lumenlog.streaming.common import RunningTable

NOON = datetime(2024, 3, 1, 12)


def arrive(spark, folder, visits):
    """Write (id, url, hours until received) as one more file of the log."""
    rows = [(i, NOON, NOON + timedelta(hours=hours), url) for i, url, hours in visits]
    spark.createDataFrame(rows, VISIT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_batch_writes_only_the_keys_it_touches(spark, tmp_out):
    source, work = f"{tmp_out}/log", f"{tmp_out}/work"
    arrive(spark, source, [(1, "http://a.x/t1", 0), (2, "http://a.x/t2", 0), (3, "http://b.x/t1", 0)])
    V.run_subject_teacher_counts(spark, source, work)
    arrive(spark, source, [(3, "http://b.x/t1", 0), (4, "http://a.x/t2", 0), (5, "broken", 0)])
    V.run_subject_teacher_counts(spark, source, work)

    written = spark.read.parquet(f"{work}/counts/changes/epoch=000000000001")
    assert [tuple(r) for r in written.where("subject = 'a'").collect()] == [("a", "t2", 2)]
    assert written.count() == 1
    counts = {tuple(r) for r in V.read_subject_teacher_counts(spark, work).collect()}
    assert counts == {("a", "t1", 1), ("a", "t2", 2), ("b", "t1", 1)}


def test_late_visits_and_malformed_ones_are_set_apart(spark, tmp_out):
    source, work = f"{tmp_out}/log", f"{tmp_out}/work"
    arrive(spark, source, [(1, "http://a.x/t1", 1), (2, "http://a.x/t1", 3), (3, "broken", 0)])
    V.run_hourly_top3_per_subject(spark, source, work)
    arrive(spark, source, [(2, "http://a.x/t1", 3), (4, "http://a.x/t2", 5)])
    V.run_hourly_top3_per_subject(spark, source, work)
    V.run_visit_ingest(spark, source, work)

    assert [r.late_visits for r in V.read_late_visits(spark, work).collect()] == [2]
    top = V.read_hourly_top3_per_subject(spark, work).select("subject", "teacher", "cnt", "pos").collect()
    assert [tuple(r) for r in top] == [("a", "t1", 1, 1)]
    assert [(r.visit_id, r.url) for r in spark.read.parquet(f"{work}/quarantine").collect()] == [(3, "broken")]


def test_whole_copies_and_repeated_batches_keep_the_newest_values(spark, tmp_out):
    table = RunningTable(f"{tmp_out}/t", "k string, v long", ["k"], compact_every=2)
    assert table.current(spark).count() == 0
    batches = [[("a", 1), (None, 1)], [("a", 2)], [("b", 1)], [(None, 5)], [("a", None)]]
    for epoch, rows in enumerate(batches):
        # Each batch runs twice, as after a failure before it was marked as done.
        for _ in range(2):
            table.write(spark.createDataFrame(rows, "k string, v long"), epoch)
    assert {tuple(r) for r in table.current(spark).collect()} == {("a", None), (None, 5), ("b", 1)}
