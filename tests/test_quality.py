"""Grade data checks on invented rows, and the distinct-count estimate against the exact count."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import grade_rows
from laurel.plans import quality
from laurel.sources.tables import read_table


def test_duplicates_and_quality_counts(spark):
    base = {"student_id": 5, "student_name": "Ana", "year": 2024, "semester": 1, "class_code": "1A",
            "course_id": 7, "subject_id": 10, "credit_hours": 40, "average_1": 80.0}
    rows = [base, dict(base), {**base, "average_1": None}, {**base, "semester": 0}, {**base, "student_id": 0},
            {**base, "credit_hours": 0, "average_1": 120.0}]
    grades = grade_rows(spark, rows)
    dups = quality.duplicate_grade_rows(grades).collect()
    assert [(d.first_row_id, d.copies) for d in dups] == [(1, 2)]
    report = quality.grade_quality_report(grades).first().asDict()
    assert report == {"course_id": 7, "rows": 6, "duplicate_rows": 1, "blank_student_rows": 1, "zero_hour_rows": 1,
                      "unknown_semester_rows": 1, "null_score_rows": 1, "out_of_range_rows": 1}


def test_spelling_conflicts_and_class_variants(spark):
    rows = [
        {"student_id": 1, "student_name": "Ana", "class_code": "1a", "year": 2024, "course_id": 1},
        {"student_id": 1, "student_name": "ANA ", "class_code": "1A", "year": 2024, "course_id": 1},
        {"student_id": 1, "student_name": "Ána", "class_code": "1A ", "year": 2024, "course_id": 1},
        {"student_id": 2, "student_name": "Bo", "class_code": "2B", "year": 2024, "course_id": 1},
    ]
    grades = grade_rows(spark, rows)
    conflicts = quality.name_spelling_conflicts(grades).collect()
    assert [(c.student_id, c.spellings, c.names) for c in conflicts] == [(1, 2, ["ANA ", "Ána"])]
    variants = quality.class_code_variants(grades).collect()
    assert [(v.student_id, v.class_code, v.spellings, v.rows) for v in variants] == [(1, "1A", ["1A", "1A ", "1a"], 3)]


def test_distinct_student_estimate_within_five_percent(spark):
    grades = read_table(spark, data_dir("sf0.1"), "grades")
    exact = {r.course_id: r.n for r in grades.groupBy("course_id").agg(F.count_distinct("student_id").alias("n")).collect()}
    estimate = {r.course_id: r.students for r in quality.approx_distinct_students_by_course(grades).collect()}
    assert set(estimate) == set(exact)
    for course, n in exact.items():
        assert abs(estimate[course] - n) <= 0.05 * n
