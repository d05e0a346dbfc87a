"""Plan shapes: built-in expressions only, pruned scans, bounded top-N."""

import pytest

from lumenlog.plans import access, audience, notes, people, visits


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    visits.top3_teachers_per_subject,
    visits.teacher_visit_counts,
    visits.daily_top3_teachers_per_subject,
    visits.subject_daily_visits,
    visits.split_url_fields,
    access.province_hit_counts,
    access.ip_range_lookup,
    access.province_top_ips,
    access.province_hourly_hits,
    access.parse_access_line,
    notes.word_file_frequency,
    notes.top_words_per_file,
    notes.explode_words,
    people.parse_score_lines,
    people.rejected_teacher_lines,
]


@pytest.mark.parametrize("job", BATCH, ids=[j.__name__ for j in BATCH])
def test_no_python_in_plans(spark, sf, job):
    plan = _plan(job(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(access.province_hit_counts(spark, sf))
    assert "ReadSchema: struct<seq_no:bigint,line:string>" in plan
    assert "received_at" not in plan
    plan = _plan(visits.teacher_visit_counts(spark, sf))
    assert "ReadSchema: struct<visit_id:bigint,url:string>" in plan


@pytest.mark.parametrize(
    "job", [visits.top3_teachers_per_subject, access.province_top_ips, access.province_top_paths, notes.top_words_per_file]
)
def test_top_n_is_limited_before_the_shuffle(spark, sf, job):
    assert "WindowGroupLimit" in _plan(job(spark, sf))


@pytest.mark.parametrize("job", [people.teachers, people.scores])
def test_people_lines_are_not_split_to_filter_them(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not [line for line in plan.splitlines() if "Filter" in line and "split(" in line]


def test_course_urls_are_parsed_once(spark, sf):
    plan = _plan(audience.visits_of_clients(spark, sf).where("visited_at IS NOT NULL"))
    assert plan.count("regexp_extract(") == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and "split(" in line]
