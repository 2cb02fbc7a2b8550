"""The merit ranking on invented rows with known answers, its variants, and its laws."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import golden_grades, golden_ranking, grade_rows
from laurel.plans import merit
from laurel.policy import OWN_SEMESTER_POLICY, TERM_COHORT_POLICY
from laurel.schema import RANKING_COLUMNS


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*RANKING_COLUMNS).collect()), key=repr)


def test_golden_ranking(spark):
    assert rows_of(merit.merit_ranking(golden_grades(spark))) == sorted(golden_ranking(), key=repr)


def test_golden_reports_counts(spark):
    ranking = merit.merit_ranking(golden_grades(spark))
    assert ranking.count() == 18
    assert ranking.filter("course_id = 189").count() == 6
    assert ranking.filter("award_pct is not null").count() == 17
    assert ranking.filter("access_score >= 8").count() == 10
    assert ranking.filter("access_score < 8").count() == 7


def test_own_semester_divides_by_own_hours(spark):
    ranking = merit.merit_ranking(golden_grades(spark), OWN_SEMESTER_POLICY)
    gil = {(r.semester, r.merit_average, r.merit_rank, r.award_pct) for r in ranking.filter("student_id = 7").collect()}
    assert gil == {(1, 60.0, 1, 35.0), (2, 60.0, 1, 35.0)}


def test_term_cohort_separates_terms(spark):
    ranking = merit.merit_ranking(golden_grades(spark), TERM_COHORT_POLICY)
    gil = {(r.semester, r.merit_rank, r.award_pct) for r in ranking.filter("student_id = 7").collect()}
    assert gil == {(1, 1, 70.0), (2, 1, 70.0)}


def test_policy_tables_match_fixed_rules(spark):
    grades = golden_grades(spark)
    excluded = spark.createDataFrame(
        [(1, 441), (1, 448), (1, 2627), (1, 3528), (2, 441), (2, 448), (2, 448)], "semester int, subject_id int"
    )
    pools = spark.createDataFrame(
        [(1, Decimal("70")), (2, Decimal("50")), (3, Decimal("30")), (3, Decimal("30"))],
        "merit_rank int, pool_pct decimal(12,2)",
    )
    with_tables = merit.merit_ranking(grades, excluded_subjects=excluded, award_pools=pools)
    assert rows_of(with_tables) == rows_of(merit.merit_ranking(grades))


def test_fractional_pools_split_exactly(spark):
    rows = []
    for rank_score, first_id in ((90.0, 100), (80.0, 200), (70.0, 300)):
        for i in range(16):
            rows.append({"student_id": first_id + i, "student_name": f"S{first_id + i}", "year": 2024,
                         "semester": 1, "class_code": "1A", "course_id": 1, "subject_id": 10,
                         "credit_hours": 40, "average_1": rank_score})
    ranking = merit.merit_ranking(grade_rows(spark, rows))
    awards = {(r.merit_rank, r.award_pct) for r in ranking.collect()}
    assert awards == {(1, 4.38), (2, 3.13), (3, 1.88)}


def test_text_keys_ignore_case_and_trailing_spaces(spark):
    rows = [
        {"student_id": 1, "student_name": "Ana", "year": 2024, "semester": 1, "class_code": "1a",
         "course_id": 1, "subject_id": 10, "credit_hours": 40, "average_1": 80.0},
        {"student_id": 1, "student_name": "ANA ", "year": 2024, "semester": 1, "class_code": "1A ",
         "course_id": 1, "subject_id": 11, "credit_hours": 40, "average_1": 60.0},
        {"student_id": 2, "student_name": "Bo", "year": 2024, "semester": 1, "class_code": "10A",
         "course_id": 1, "subject_id": 10, "credit_hours": 40, "average_1": 70.0},
    ]
    ranking = merit.merit_ranking(grade_rows(spark, rows)).orderBy("student_id").collect()
    assert [(r.student_name, r.class_code, r.subject_count, r.merit_average, r.merit_rank) for r in ranking] == [
        ("ANA ", "1A ", 2, 70.0, 1),
        ("Bo", "10A", 1, 70.0, 1),
    ]


def test_zero_denominator_fails(spark):
    rows = [{"student_id": 1, "student_name": "Ana", "year": 2024, "semester": 1, "class_code": "1A",
             "course_id": 1, "subject_id": 10, "credit_hours": 0, "average_1": 80.0}]
    with pytest.raises(Exception, match="zero credit-hour denominator"):
        merit.merit_ranking(grade_rows(spark, rows)).collect()


def test_empty_grades_give_empty_ranking(spark):
    assert merit.merit_ranking(grade_rows(spark, []).limit(0)).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark):
    grades = golden_grades(spark)
    shuffled = grades.repartition(7).orderBy(F.rand(3))
    assert rows_of(merit.merit_ranking(shuffled)) == rows_of(merit.merit_ranking(grades))


def test_excluded_rows_change_nothing(spark):
    grades = golden_grades(spark)
    extra = grades.filter("student_id = 1").withColumn("subject_id", F.lit(441)).withColumn("average_1", F.lit(5.0))
    assert rows_of(merit.merit_ranking(grades.unionByName(extra))) == rows_of(merit.merit_ranking(grades))


def test_ranking_laws_at_scale(spark):
    from conftest import data_dir
    from laurel.sources.tables import read_table

    ranking = merit.merit_ranking(read_table(spark, data_dir("sf0.01"), "grades")).withColumn(
        "series", F.substring("class_code", 1, 1)
    )
    gaps = ranking.groupBy("course_id", "series").agg(
        F.max("merit_rank").alias("top"), F.count_distinct("merit_rank").alias("distinct_ranks")
    )
    assert gaps.filter("top != distinct_ranks").count() == 0
    assert ranking.filter("access_score >= 7.75 and access_score < 8").count() == 0
    shares = ranking.filter("merit_rank <= 3").groupBy("course_id", "series", "merit_rank").agg(
        F.sum("award_pct").alias("total"), F.count(F.lit(1)).alias("n"), F.max("merit_rank").alias("r")
    )
    pools = {1: 70, 2: 50, 3: 30}
    for row in shares.collect():
        assert abs(row.total - pools[row.r]) <= 0.005 * row.n + 1e-9


def test_student_term_averages_flag_lifts(spark):
    averages = merit.student_term_averages(golden_grades(spark))
    lifted = {r.student_id for r in averages.filter("lifted").collect()}
    assert lifted == {3, 16, 18}
    lia = averages.filter("student_id = 12").first()
    assert lia.raw_average is None and lia.lifted is False


def test_mixed_denominator_terms_find_semester_two_over_semester_one_hours(spark):
    rows = merit.mixed_denominator_terms(golden_grades(spark)).collect()
    assert [(r.student_id, r.own_hours, r.used_hours, r.merit_average) for r in rows] == [(7, 80, 40, 120.0)]


def test_unranked_students_and_reasons(spark):
    rows = merit.unranked_students(golden_grades(spark)).collect()
    assert {(r.student_id, r.reason, r.rows) for r in rows} == {(13, "semester", 1), (14, "excluded_subject", 1)}


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_per_student_results_read_grades_once_pruned_and_filtered(spark, scratch):
    path = f"{scratch}/grades"
    grade_rows(spark, [{"student_id": 1, "semester": 1, "credit_hours": 40}]).write.parquet(path)
    from laurel.operators.averages import spelling_totals

    results = merit.results_from_totals(spelling_totals(merit.scored_rows(spark.read.parquet(path))))
    plan = plan_text(results)
    assert sum(1 for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line) == 1
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [Or(And(EqualTo(semester,1)" in plan
    assert "nac_1" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_large_or_gapped_policy_tables_fall_back_to_joins(spark):
    grades = golden_grades(spark)
    excluded = spark.createDataFrame([(1, 441), (1, 448), (1, 2627), (1, 3528), (2, 441), (2, 448)],
                                     "semester int, subject_id int")
    gapped = spark.createDataFrame([(1, Decimal("70")), (3, Decimal("30.5"))], "merit_rank int, pool_pct decimal(12,2)")
    assert merit.policy_from_tables(excluded, gapped) is None
    ranking = merit.merit_ranking(grades, excluded_subjects=excluded, award_pools=gapped)
    awards = {(r.student_id, r.award_pct) for r in ranking.filter("course_id = 189").collect()}
    assert (4, 30.5) in awards and (3, None) in awards and (1, 35.0) in awards
    small = merit.policy_from_tables(excluded, gapped.filter("merit_rank = 1"), max_rows=10)
    assert small.award_pools == (Decimal("70.00"),)
    assert merit.policy_from_tables(excluded, gapped, max_rows=1) is None


def test_loading_the_same_rows_twice_doubles_counts_not_averages(spark):
    grades = golden_grades(spark)
    once = {(r.student_id, r.student_name, r.semester): r for r in merit.merit_ranking(grades).collect()}
    twice = merit.merit_ranking(grades.unionByName(grades)).collect()
    for r in twice:
        before = once[(r.student_id, r.student_name, r.semester)]
        assert r.subject_count == 2 * before.subject_count
        assert (r.merit_average, r.access_score, r.merit_rank) == (
            before.merit_average, before.access_score, before.merit_rank
        )
