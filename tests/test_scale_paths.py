"""The code paths taken at large scale give the same rows as the small-scale ones."""

from pyspark.sql import functions as F

from lumenlog.operators import ranges
from lumenlog.plans import access, notes, visits


def test_shuffled_range_join_equals_broadcast(spark, sf, monkeypatch):
    small = sorted(tuple(r) for r in access.ip_range_lookup(spark, sf).collect())
    monkeypatch.setattr(ranges, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = access.ip_range_lookup(spark, sf)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert sorted(tuple(r) for r in df.collect()) == small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_positions_do_not_depend_on_partition_count(spark, sf):
    results = []
    for parts in ("1", "3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            ranked = [tuple(r) for r in visits.teacher_visit_ranking(spark, sf).collect()]
            words = [tuple(r) for r in notes.word_count(spark, sf).collect()]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results.append((ranked, words))
    assert all(r == results[0] for r in results)
    assert [r[2] for r in results[0][0]] == list(range(1, len(results[0][0]) + 1))


def test_skewed_identical_rows_spread_over_partitions(spark):
    from lumenlog.operators.ranking import with_positions

    # made-up rows: a third of them identical, the rest distinct
    df = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("v"))
    # small data would be coalesced into one partition; keep the sort's partitions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_positions(df.repartition(6), [F.desc("v")])
        sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        rows = out.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 0.5 * sum(sizes)
    assert [r.pos for r in rows] == list(range(1, 30001))
    assert [r.v for r in rows] == sorted((r.v for r in rows), reverse=True)


def test_running_sum_matches_python(spark):
    from lumenlog.operators.ranking import with_running_sum

    # made-up values with repeated sort keys spread over several partitions
    rows = [(i, (i * 37) % 11, (i * 7) % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long, v long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.run for r in with_running_sum(df, [F.col("k"), F.col("id")], "v", "run").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0
    want = {}
    for i, k, v in sorted(rows, key=lambda r: (r[1], r[0])):
        total += v
        want[i] = total
    assert got == want


def test_previous_value_matches_python(spark):
    from lumenlog.operators.ranking import with_previous

    # made-up rows spread over several partitions, some of them empty after the sort
    rows = [(i, (i * 53) % 997) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.id: r.prev for r in with_previous(df, [F.col("k"), F.col("id")], "id", "prev").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {ordered[0][0]: None}
    for a, b in zip(ordered, ordered[1:]):
        want[b[0]] = a[0]
    assert got == want


def test_one_sort_serves_sums_and_previous_values(spark):
    from lumenlog.operators.ranking import in_order, previous_value, running_sums

    # made-up rows; every third one is left out between the two steps
    df = spark.createDataFrame([(i, (i * 53) % 997) for i in range(1500)], "id long, k long").repartition(7)
    rows = previous_value(in_order(df, [F.col("k"), F.col("id")]), "id", "prev").where("id % 3 > 0").withColumn("one", F.lit(1))
    got = {r.id: (r.prev, r.place, r.total) for r in running_sums(rows, {"place": "one", "total": "k"}).collect()}
    want, prev, place, total = {}, None, 0, 0
    for i, k in sorted(((i, (i * 53) % 997) for i in range(1500)), key=lambda r: (r[1], r[0])):
        if i % 3:
            place, total = place + 1, total + k
            want[i] = (prev, place, total)
        prev = i
    assert got == want
