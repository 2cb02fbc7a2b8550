"""Reports over a stored ranking: order, counts on edge cases, and the integrity check."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import golden_grades
from laurel.plans import merit, reports
from laurel.sources.tables import read_table
from conftest import data_dir


def published(spark):
    return read_table(spark, data_dir("sf0.01"), "published_ranking")


def test_ranking_report_is_ordered_by_course_then_series(spark):
    rows = reports.ranking_report(published(spark)).collect()
    keys = [(r.course_id, r.class_code[:1]) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == published(spark).count()


def test_course_report_is_one_course_ordered_by_series(spark):
    rows = reports.course_ranking_report(published(spark), 189).collect()
    assert rows and {r.course_id for r in rows} == {189}
    series = [r.class_code[:1] for r in rows]
    assert series == sorted(series)
    assert reports.course_ranking_report(published(spark), -1).count() == 0


def test_scholarship_list_order(spark):
    rows = reports.scholarship_list(published(spark)).collect()
    keys = [(r.course_id, r.series, r.merit_rank, r.student_id) for r in rows]
    assert keys == sorted(keys)


def test_counts_on_empty_ranking_are_zero(spark):
    empty = published(spark).limit(0)
    assert reports.award_count(empty).first()[0] == 0
    assert reports.access_pass_count(empty).first()[0] == 0
    assert reports.access_fail_count(empty).first()[0] == 0


def test_pass_fail_and_null_add_up(spark):
    ranking = merit.merit_ranking(golden_grades(spark))
    passes = reports.access_pass_count(ranking).first()[0]
    failures = reports.access_fail_count(ranking).first()[0]
    nulls = ranking.filter("access_score is null").count()
    assert (passes, failures, nulls) == (10, 7, 1)


def test_integrity_check_accepts_a_computed_ranking_and_flags_broken_rows(spark):
    ranking = merit.merit_ranking(golden_grades(spark)).withColumn("row_id", F.monotonically_increasing_id())
    assert reports.ranking_integrity_check(ranking).count() == 0
    broken = ranking.withColumn(
        "access_score", F.when(F.col("student_id") == 4, F.lit(7.8)).otherwise(F.col("access_score"))
    ).withColumn("award_pct", F.when(F.col("student_id") == 1, F.lit(70.0)).otherwise(F.col("award_pct")))
    flags = {(r.rank_ok, r.award_ok, r.access_ok) for r in reports.ranking_integrity_check(broken).collect()}
    assert flags == {(True, True, False), (True, False, True)}


def test_quantiles_lie_within_the_rank_bound(spark):
    ranking = published(spark)
    quartiles = reports.approx_average_quantiles_by_cohort(ranking).collect()
    values = {}
    for r in ranking.filter("merit_average is not null").withColumn("series", F.substring("class_code", 1, 1)).collect():
        values.setdefault((r.course_id, r.series), []).append(r.merit_average)
    for q in quartiles:
        data = sorted(values[(q.course_id, q.series)])
        n = len(data)
        assert q.rows == n
        for fraction, value in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
            first = data.index(value) + 1
            last = n - data[::-1].index(value)
            target = fraction * n
            slack = 0.01 * n + 1
            assert first - slack <= target <= last + slack
