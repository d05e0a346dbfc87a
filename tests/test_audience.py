"""Visitors, journeys and searches against plain Python over the same rows."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lumenlog.operators.components import smallest_reachable
from lumenlog.operators.visits import course_visits
from lumenlog.plans import audience, catalog, journeys, search


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()))


def visits_of(spark, folder):
    """``subject, teacher, visited_at, visit_id, visitor_id`` of all course visits."""
    visits = course_visits(spark.read.parquet(f"{folder}/visit_log.parquet"), "visit_id", "visited_at").collect()
    clients = {r.visit_id: r.visitor_id for r in spark.read.parquet(f"{folder}/visit_clients.parquet").collect()}
    return [(v.subject, v.teacher, v.visited_at, v.visit_id, clients.get(v.visit_id)) for v in visits]


def test_teacher_audience(spark, folder):
    teachers, days = defaultdict(int), defaultdict(lambda: defaultdict(set))
    for subject, teacher, at, _, visitor in visits_of(spark, folder):
        teachers[subject, teacher] += 1
        if visitor is not None:
            days[subject, teacher][visitor] |= {at.date()} if at else set()
    want = defaultdict(list)
    for (subject, teacher), n in teachers.items():
        seen = days[subject, teacher]
        want[subject].append((-len(seen), teacher, n, sum(len(d) > 1 for d in seen.values())))
    out = [(s, t, n, -v, back, i) for s, all_ in want.items() for i, (v, t, n, back) in enumerate(sorted(all_), 1)]
    assert rows(audience.teacher_audience(spark, folder)) == sorted(out)


def test_retention(spark, folder):
    log = {r.visit_id: r.visited_at for r in spark.read.parquet(f"{folder}/visit_log.parquet").collect()}
    weeks = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/visit_clients.parquet").collect():
        if r.visitor_id is not None and log.get(r.visit_id):
            day = log[r.visit_id].date()
            weeks[r.visitor_id].add(day - dt.timedelta(days=day.isoweekday() % 7))
    new = Counter(min(w) for w in weeks.values())
    came = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    want = [(first, after, new[first], n, n / new[first]) for (first, after), n in came.items()]
    assert rows(audience.visitor_retention(spark, folder)) == sorted(want)


def joined(pairs):
    """Smallest vertex of each vertex's group."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_people(spark, folder):
    clients = spark.read.parquet(f"{folder}/visit_clients.parquet").select("visitor_id", "user_id").collect()
    links = {tuple(c) for c in clients if None not in tuple(c)}
    person = joined(((0, v), (1, u)) for v, u in links)
    accounts = Counter(person[1, u] for u in {u for _, u in links})
    want = []
    for v in {c.visitor_id for c in clients} - {None}:
        root = person.get((0, v), (0, v))
        want.append((v, root[1], accounts[root]))
    assert rows(audience.people_behind_visits(spark, folder)) == sorted(want)


def test_long_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(500)]
    edges = chain + [(1000, i) for i in range(1001, 1100)] + [(2000, 2001), (2001, 2002), (2002, 2000), (3, 3), (1, 0)]
    edges += [(5000 - 7 * i % 97, 5000 - 7 * (i + 1) % 97) for i in range(96)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert found == {x: r for x, r in joined(edges).items() if x != r}
    assert smallest_reachable(spark.createDataFrame([], "x long, y long"), "x", "y").collect() == []


def test_range_counts(spark, folder):
    days = defaultdict(lambda: defaultdict(set))
    for subject, _, at, _, visitor in visits_of(spark, folder):
        if at and visitor is not None:
            days[subject][at.date()].add(visitor)
    want = {}
    for subject, seen in days.items():
        for first in seen:
            for last in seen:
                if 0 <= (last - first).days < 31:
                    want[subject, first, last] = len(set().union(*(v for d, v in seen.items() if first <= d <= last)))
    found = {(r.subject, r.first_day, r.last_day): r.visitors for r in audience.visitor_range_counts(spark, folder).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_recommendations(spark, folder):
    seen = defaultdict(set)
    for _, teacher, _, _, visitor in visits_of(spark, folder):
        if visitor is not None:
            seen[teacher].add(visitor)
    others = defaultdict(list)
    for a, b in combinations(sorted(seen), 2):
        together = len(seen[a] & seen[b])
        if together >= 3:
            score = round(together / math.sqrt(len(seen[a]) * len(seen[b])), 6)
            others[a].append((-score, -together, b))
            others[b].append((-score, -together, a))
    want = [(t, i, o, -n, -s) for t, all_ in others.items() for i, (s, n, o) in enumerate(sorted(all_)[:5], 1)]
    assert rows(audience.teacher_recommendations(spark, folder)) == sorted(want)


def test_members_of_nearly_all_sets_make_no_pairs(spark):
    # 40 sets: two members in all of them, two more in half of them each
    members = [(o, m) for o in range(40) for m in (0, 1, 2 + o % 2, 4 + o % 2, 100 + o)]
    found = audience.overlapping_sets(spark.createDataFrame(members, "owner long, member long"), 3)
    want = [(a, b, 4) for a, b in combinations(range(40), 2) if a % 2 == b % 2]
    assert rows(found) == want


@pytest.mark.parametrize("least", [1, 3])
def test_sets_that_share_common_and_rare_members(spark, least):
    # made-up sets: 90 members in nearly half of the 60 sets, others in few
    sets = {o: {m for m in range(400) if (o * 7919 + m * m * 31) % 101 < (45 if m < 90 else 2)} for o in range(60)} | {90: {1, 2, 3}, 91: {1, 2, 3}}
    members = [(o, m) for o, all_ in sets.items() for m in all_]
    found = audience.overlapping_sets(spark.createDataFrame(members, "owner long, member long"), least)
    want = [(a, b, n) for a, b in combinations(sorted(sets), 2) if (n := len(sets[a] & sets[b])) >= least]
    assert rows(found) == want
    # shared members are counted in one pass over the pairs
    assert "Union" not in found._jdf.queryExecution().executedPlan().toString()


def test_session_paths(spark, folder):
    visits = defaultdict(list)
    for _, teacher, at, visit, visitor in visits_of(spark, folder):
        if at and visitor is not None:
            visits[visitor].append((at, visit, teacher))
    sessions = []
    for seen in visits.values():
        last = None
        for at, _, teacher in sorted(seen):
            if last is None or at - last > dt.timedelta(minutes=30):
                sessions.append([])
            if sessions[-1][-1:] != [teacher]:
                sessions[-1].append(teacher)
            last = at
    counts = Counter(p for s in sessions for p in {tuple(s[i:j]) for i in range(len(s)) for j in range(i + 2, min(len(s), i + 9) + 1)})
    want = sorted((list(p), n) for p, n in counts.items() if n >= 4)
    assert want and max(len(p) for p, _ in want) < 9
    assert rows(journeys.session_path_patterns(spark, folder, least_sessions=4)) == want


TERM = re.compile(r"[^\W_]+")


def test_phrase_search(spark, tmp_out):
    # file lines and searches made up for the test
    notes = [(1, 1, "Red fish, red fish red"), (1, 2, "blue"), (2, 1, "the RED-fish"), (2, 2, ""), (3, 1, "fish"), (3, 2, "red")]
    asked = ["red+fish", "Red%20Fish!&x=1", "red+fish+red", "fish+red#a", "nothing+here", "%zz", "+", "blue", "red"]
    line = "20260301000000000|1.2.3.4|h|/search?q={}|a|-"
    log = [(i, line.format(q)) for i, q in enumerate(asked)] + [(0, line.format(asked[0])), (99, "x|1.1.1.1|h|/other?q=red"), (100, "")]
    spark.createDataFrame(notes, "file_id long, line_no long, line string").write.parquet(f"{tmp_out}/note_lines.parquet")
    spark.createDataFrame(log, "seq_no long, line string").write.parquet(f"{tmp_out}/access_lines.parquet")
    assert rows(search.note_phrase_search(spark, tmp_out)) == [
        ("blue", 1, 1, 1, [1]), ("fish red", 1, 1, 2, [1]), ("nothing here", 1, 0, 0, []), ("red", 1, 3, 5, [1, 2, 3]),
        ("red fish", 2, 2, 3, [1, 2]), ("red fish red", 1, 1, 2, [1]), ("zz", 1, 0, 0, []),
    ]


def test_phrase_search_equals_a_scan(spark, folder):
    phrases = [r.phrase.split(" ") for r in search.searched_phrases(spark, folder).collect()]
    lines = [(r.file_id, search_terms) for r in spark.read.parquet(f"{folder}/note_lines.parquet").collect() if (search_terms := terms(spark, r.line))]
    hits = defaultdict(Counter)
    for file_id, found in lines:
        for phrase in phrases:
            n = sum(found[i : i + len(phrase)] == phrase for i in range(len(found) - len(phrase) + 1))
            if n:
                hits[" ".join(phrase)][file_id] += n
    want = {" ".join(p): (len(h := hits[" ".join(p)]), sum(h.values()), sorted(h, key=lambda f: (-h[f], f))[:10]) for p in phrases}
    assert {r.phrase: (r.files, r.hits, r.best_files) for r in search.note_phrase_search(spark, folder).collect()} == want


def terms(spark, line):
    import regex

    return [t.lower() for t in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line)]


def test_name_variants(spark, tmp_out):
    # names made up for the test
    names = ["li", "Li", "lii", "l", "liu", "uil", "il", "王", "王王", "李", "x" * 3000, "x" * 2999 + "y", "x" * 3001, "é", "é", "a b", "a  b", "ab"]
    urls = [f"http://{s}.a.cn/{n}" for s in ("php", "java") for n in names if s == "php" or n > "l"] + ["http://php.a.cn/li"]
    spark.createDataFrame(list(enumerate(urls)), "visit_id long, url string").write.parquet(f"{tmp_out}/visit_log.parquet")

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    counts = Counter((u.split("/", 3)[2].split(".")[0], u.split("/", 3)[3]) for u in urls)
    want = [
        (s, a, b, counts[s, a], counts[s, b]) for s in ("php", "java")
        for a, b in combinations(sorted(n for t, n in counts if t == s), 2) if apart(a, b)
    ]
    assert rows(catalog.teacher_name_variants(spark, tmp_out)) == sorted(want)


def test_name_variants_of_the_log(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = rows(catalog.teacher_name_variants(spark, folder))
    visits = {(r.subject, r.teacher): r.visits for r in catalog.canonical_teacher_ranking(spark, folder).collect()}
    assert found and all(a < b and (visits[s, a], visits[s, b]) == (n, m) for s, a, b, n, m in found)
