"""Catalog jobs against plain Python over the same rows."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest

from lumenlog.plans import catalog, people, visits


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()))


def course(url):
    """Subject and teacher of a URL, or None."""
    head, mark, rest = re.split(r"[?#]", (url or "").strip(" \t\r\n"))[0].partition("://")
    fields = [f for f in rest.split("/") if f]
    if not mark or not fields:
        return None
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    subject, left = lower(fields[0]).split(":")[0].split(".")[0], fields[1:]
    if subject == "www" and left:
        subject, left = lower(left[0]), left[1:]
    if not subject or not left:
        return None
    try:
        whole = not re.search("%(?![0-9A-Fa-f]{2})", left[-1])
        return subject, unquote_to_bytes(left[-1]).decode() if whole else left[-1]
    except UnicodeDecodeError:
        return subject, left[-1]


def ranked(urls):
    counts = defaultdict(list)
    for (subject, teacher), n in Counter(filter(None, map(course, urls))).items():
        counts[subject].append((-n, teacher))
    return sorted((s, t, -n, i) for s, all_ in counts.items() for i, (n, t) in enumerate(sorted(all_), 1))


def test_canonical_ranking(spark, folder):
    log = spark.read.parquet(f"{folder}/visit_log.parquet").select("visit_id", "url").dropDuplicates(["visit_id"])
    assert rows(catalog.canonical_teacher_ranking(spark, folder)) == ranked(r.url for r in log.collect())


def test_canonical_ranking_of_odd_urls(spark, tmp_out):
    # URLs made up for the test
    urls = ["http://PHP.x.cn:80/a+b%20c/?q", " https://php.x.cn//a+b%20c#z\r\n", "http://www.x.cn/PHP/%FFd", "http://www.x.cn/php", "php/a", None]
    urls += ["http://php.x.cn/%zz", "http://php.x.cn/%EF%BF%BD", "http://php.x.cn/王", "http://php.x.cn/%E7%8E%8B", "://", "http:///"]
    spark.createDataFrame(list(enumerate(urls)), "visit_id long, url string").write.parquet(f"{tmp_out}/visit_log.parquet")
    assert rows(catalog.canonical_teacher_ranking(spark, tmp_out)) == ranked(urls)


def test_weekly_trend(spark, folder):
    log = visits.distinct_visits(spark.read.parquet(f"{folder}/visit_log.parquet"), "visited_at").where("visited_at IS NOT NULL")
    sunday = lambda d: d - dt.timedelta(days=d.isoweekday() % 7)
    days = log.selectExpr("teacher", "CAST(visited_at AS DATE) AS day").collect()
    counts = Counter((r.teacher, sunday(r.day)) for r in days)
    weeks = sorted({w for _, w in counts})
    want = []
    for teacher in {t for t, _ in counts}:
        for k in range(1, (weeks[-1] - weeks[0]).days // 7 + 1):
            week = weeks[0] + dt.timedelta(days=7 * k)
            now, then = counts[teacher, week], counts[teacher, week - dt.timedelta(days=7)]
            if max(now, then) >= 10:
                want.append((teacher, week, now, then, now - then, (now - then) / then if then else None))
    assert rows(catalog.teacher_weekly_trend(spark, folder)) == sorted(want)


def test_keywords(spark, tmp_out):
    lines = [(1, "Rare, common common"), (1, None), (2, "COMMON x1 x1"), (3, "common été -- x1"), (4, "...")]
    spark.createDataFrame(lines, "file_id long, line string").write.parquet(f"{tmp_out}/note_lines.parquet")
    score = lambda n, files: round(n * math.log(3 / files), 6)
    want = [(1, 1, "rare", 1, 1, score(1, 1)), (2, 1, "x1", 2, 2, score(2, 2))]
    want += [(3, 1, "été", 1, 1, score(1, 1)), (3, 2, "x1", 1, 2, score(1, 2))]
    assert rows(catalog.file_keywords(spark, tmp_out)) == want


def test_registry(spark, folder, tmp_out):
    records = defaultdict(set)
    for r in people.teachers(spark, folder).collect():
        records[r.id].add(tuple(r))
    catalog.teacher_registry(spark, folder, tmp_out)
    read = lambda name: rows(spark.read.parquet(f"{tmp_out}/{name}"))
    assert read("registry") == sorted(r for all_ in records.values() if len(all_) == 1 for r in all_)
    assert read("conflicts") == sorted(r for all_ in records.values() if len(all_) > 1 for r in all_)


def test_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x \r\n\r\nx \ny\rz")
    (tmp_path / "b.txt").write_bytes(b"y\n")
    found = catalog.load_text_files(spark, {"notes": str(tmp_path / "a.txt"), "rules": str(tmp_path / "b.txt")})
    assert rows(found) == [("notes", "", 1), ("notes", "x ", 2), ("notes", "y", 1), ("notes", "z", 1), ("rules", "y", 1)]
