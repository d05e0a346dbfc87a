"""Click paths, service quality, network blocks, file layout, text sources and streamed results."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lumenlog.operators.access import parse_access
from lumenlog.operators.ranges import network_blocks
from lumenlog.plans import access, catalog, notes, people, traffic, visits
from lumenlog.streaming import results


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_click_paths(spark, folder):
    parsed = parse_access(spark.read.parquet(f"{folder}/access_lines.parquet")).dropDuplicates(["seq_no"])
    seen, want = {}, {}
    for r in sorted((r for r in parsed.collect() if r.ip_num is not None and r.event_time), key=lambda r: (r.event_time, r.seq_no)):
        host = (r.referer or "").partition("://")[2].split("/")[0]
        if host:
            want[r.seq_no] = (r.seq_no, r.ip_num, host, *seen.get((r.ip_num, host), (None, None)))
        seen[r.ip_num, r.host] = (r.seq_no, r.path)
    found = {r.seq_no: tuple(r) for r in traffic.referer_click_paths(spark, folder).collect()}
    assert found == want and any(r[3] is not None for r in want.values())


def test_service_quality(spark, folder):
    results_ = {r.seq_no: r for r in spark.read.parquet(f"{folder}/access_results.parquet").collect()}
    want = defaultdict(lambda: [0] * 5)
    for line in access.ip_range_lookup(spark, folder).collect():
        counts, r = want[line.province], results_.get(line.seq_no)
        counts[0] += 1
        if r:
            counts[1] += 1
            counts[2] += 400 <= r.status <= 499
            counts[3] += 500 <= r.status <= 599 or r.status == 0
            counts[4] += r.sent_bytes or 0
    out = [(p, h, a, c, s, (c + s) / a if a else None, b) for p, (h, a, c, s, b) in want.items()]
    assert rows(traffic.province_service_quality(spark, folder)) == sorted(out)


def test_fewest_blocks(spark):
    spans = [(0, 0), (0, 31), (1, 30), (5, 5), (7, 8), (3, 17), (31, 31), (16, 31), (2, 29)]
    ranges = spark.createDataFrame([(a, b, f"{a}-{b}") for a, b in spans], "start_num long, end_num long, province string")
    want = set()
    for a, b in spans:
        at = a
        while at <= b:
            # the largest aligned block that starts here and fits
            size = max(s for k in range(6) if at % (s := 1 << k) == 0 and at + s - 1 <= b)
            want.add((at, at + size - 1, 6 - size.bit_length(), f"{a}-{b}"))
            at += size
    assert {tuple(r) for r in network_blocks(ranges, bits=5).collect()} == want


def test_blocks_hold_the_rules(spark, folder):
    rules = access.load_ip_rules(spark, folder).where("start_num < 4294967296").collect()
    blocks = access.province_cidr_blocks(spark, folder).collect()
    size = lambda all_: Counter({p: 0 for p in ()}) + sum((Counter({r.province: min(r.end_num, 2**32 - 1) - r.start_num + 1}) for r in all_), Counter())
    assert size(rules) == size(blocks)
    spans = sorted((b.start_num, b.end_num) for b in blocks)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    for b in blocks:
        address, prefix = b.cidr.split("/")
        n = int.from_bytes(bytes(map(int, address.split("."))), "big")
        assert (n, n + 2 ** (32 - int(prefix)) - 1) == (b.start_num, b.end_num)


def test_rejected_rules_lie_in_the_quarantine(spark, folder, tmp_out):
    access.load_ip_rules(spark, folder, f"{tmp_out}/q").collect()
    found = spark.read.parquet(f"{tmp_out}/q")
    assert found.count() and rows(found) == rows(access.rejected_ip_rules(spark, folder))


def test_searches_read_few_files(spark, sf, tmp_out):
    files = access.access_log_layout(spark, sf, f"{tmp_out}/log", files=64).collect()
    stored = spark.read.parquet(f"{tmp_out}/log")
    curated, _ = access.curate_frames(spark.read.parquet(f"{sf}/access_lines.parquet"), spark.read.parquet(f"{sf}/ip_rules.parquet"))
    assert sum(f.lines for f in files) == stored.count() and rows(stored.select("seq_no")) == rows(curated.select("seq_no"))
    addresses = sum(f.first_ip_num <= 2**31 + 2**24 and f.last_ip_num >= 2**31 for f in files)
    noon = dt.datetime(2026, 3, 10, 12)
    times = sum(f.first_time <= noon + dt.timedelta(hours=6) and f.last_time >= noon for f in files)
    assert addresses <= len(files) / 3 and times <= len(files) / 3


@pytest.fixture(scope="module")
def text_sources(spark, data_root, tmp_path_factory):
    """Tables as text files, each in a folder of its own."""
    root, paths = tmp_path_factory.mktemp("texts"), {}
    for name in ("visit_log", "access_lines", "ip_rules", "note_lines", "teacher_lines", "score_lines"):
        table = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        paths[name] = str(root / f"{name}-files")
        table.select(table["url" if name == "visit_log" else "line"].alias("value")).repartition(3).write.text(paths[name])
    return paths


def lines_of(spark, paths, name):
    return [r.value for r in spark.read.text(paths[name]).collect()]


def test_words_from_text_files(spark, text_sources):
    counts = Counter()
    for line in lines_of(spark, text_sources, "note_lines"):
        counts.update(line.rstrip(" ").split(" ") if line.rstrip(" ") or not line else [])
    assert [tuple(r) for r in notes.word_count(spark, text_sources).collect()] == [
        (w, n, i) for i, (w, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])), 1)
    ]


def test_people_from_text_files(spark, text_sources):
    lines = spark.createDataFrame([(x,) for x in lines_of(spark, text_sources, "teacher_lines")], "line string")
    from lumenlog.operators.records import parsed_rows

    want = parsed_rows(lines, ",", people.TEACHER_SCHEMA)
    assert rows(people.parse_teacher_lines(spark, text_sources)) == rows(want) != []


def test_report_from_text_files(spark, text_sources):
    lines = spark.createDataFrame(list(enumerate(lines_of(spark, text_sources, "access_lines"))), "seq_no long, line string")
    rules = spark.createDataFrame([(x,) for x in lines_of(spark, text_sources, "ip_rules")], "line string")
    report = catalog.site_report(spark, text_sources)
    provinces = [(r.item, r.cnt) for r in report.where("report = 'provinces'").orderBy("pos").collect()]
    assert provinces == sorted(map(tuple, access.province_hit_counts_frame(lines, rules).collect()), key=lambda x: (-x[1], x[0]))
    words = report.where("report = 'words'").select("item", "cnt", "pos")
    assert rows(words) == rows(notes.word_count(spark, text_sources))
    teachers = report.where("report = 'teachers'").select("grp", "item", "cnt", "pos")
    assert rows(teachers) == rows(visits.top3_teachers_per_subject(spark, text_sources)) != []


def test_no_split_inside_a_filter(spark, sf, tmp_out):
    for job in (people.parse_teacher_lines, people.rejected_teacher_lines):
        plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert not [x for x in plan.splitlines() if "Filter" in x and "split(" in x]


def test_results_pair_in_any_order(spark, tmp_out):
    at = lambda minutes: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)
    line = "20260301000000000|1.2.3.4|host|/{}|a|-"
    asked = [(i, at(0), line.format(i)) for i in range(6)] + [(6, at(0), "no ip")]
    told = [(0, at(5), 200, 7), (1, at(-120), 404, None), (2, at(120), 500, 1), (3, at(121), 200, 1), (9, at(0), 200, 1), (6, at(1), 0, 2)]
    write = lambda rows_, schema, name: spark.createDataFrame(rows_, schema).write.mode("append").parquet(f"{tmp_out}/{name}")
    lines, answers = "seq_no long, received_at timestamp, line string", "seq_no long, received_at timestamp, status int, sent_bytes long"
    # results of early lines come late, lines of early results too, and lines again
    for part in (0, 1):
        write([*asked[part::2], asked[0]], lines, "lines")
        write(told[1 - part :: 2], answers, "results")
        results.run_access_results(spark, f"{tmp_out}/lines", f"{tmp_out}/results", f"{tmp_out}/work")
    want = [(0, "host", "/0", 200, 7), (1, "host", "/1", 404, None), (2, "host", "/2", 500, 1), (6, None, None, 0, 2)]
    assert rows(results.read_access_results(spark, f"{tmp_out}/work")) == want
