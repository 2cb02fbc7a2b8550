"""Reports and copies about single students, on invented rows (names and marks are made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import golden_grades, grade_rows
from laurel import jobs
from laurel.plans import changes, merit, pseudonyms
from laurel.schema import GRADE_COLUMNS
from laurel.sources.tables import read_table


def test_pseudonyms_keep_the_ranking_and_hide_students(spark):
    grades = read_table(spark, data_dir("sf0.001"), "grades")
    copy = jobs.pseudonymised_grades(spark, data_dir("sf0.001"))
    assert copy.schema.simpleString() == grades.schema.simpleString()
    unnamed = [c for c in GRADE_COLUMNS if c not in ("student_id", "student_name")]
    assert copy.select(unnamed).exceptAll(grades.select(unnamed)).isEmpty()
    assert copy.count() == grades.count() == copy.select("row_id").distinct().count()
    assert copy.select("student_id").distinct().count() == grades.select("student_id").distinct().count()
    assert copy.filter("student_id = 0").count() == grades.filter("student_id = 0").count()
    ranked = lambda df: sorted(map(repr, merit.merit_ranking(df).drop("student_id", "student_name").collect()))
    assert ranked(copy) == ranked(grades)
    names = copy.select("student_name").filter("student_name != ''").distinct()
    assert names.join(grades, "student_name", "left_semi").isEmpty()


def test_stand_ins_are_one_to_one_and_new_each_time(spark):
    ids = [0, 1, 2, -1, 2**31 - 1, -(2**31), 65536, 100]
    numbers = spark.createDataFrame([(i,) for i in ids], "student_id int")
    first, second = ([r[0] for r in numbers.select(pseudonyms.permuted(F.col("student_id"), s)).collect()] for s in ("a", "b"))
    assert len(set(first)) == len(set(second)) == len(ids) and first != second
    many = spark.range(200_000).select(pseudonyms.permuted(F.col("id").cast("int"), "a").alias("id"))
    assert many.distinct().count() == 200_000
    rows = [{"student_id": 7, "student_name": n} for n in ("Ana Lima", "ANA LIMA  ", "Ana  Lima", "  ")]
    copy = pseudonyms.pseudonymised_grades(grade_rows(spark, [*rows, {"student_id": 8, "student_name": "Ana Lima"}]))
    names = {(r.student_id, r.student_name) for r in copy.collect()}
    assert len(names) == 4 and sum(name == "" for _, name in names) == 1


def test_copying_reads_each_grade_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    grades = grade_rows(spark, [{"student_id": i} for i in range(100)])
    copy = pseudonyms.pseudonymised_grades(grades.mapInArrow(counted, grades.schema))
    assert sorted(r.row_id for r in copy.collect()) == list(range(1, 101)) and read.value == 100


def test_no_student_becomes_blank(spark, monkeypatch):
    monkeypatch.setattr(pseudonyms, "permuted", lambda number, secret: number - 1)  # sends 1 to 0 and 0 to -1
    copy = pseudonyms.pseudonymised_grades(grade_rows(spark, [{"student_id": i} for i in (0, 1, 2)]))
    assert sorted(r.student_id for r in copy.collect()) == [-1, 0, 1]


def test_awards_are_lost_to_the_third_better_average(spark):
    row = lambda student, year, mark: {
        "student_id": student, "student_name": "x", "year": year, "semester": 1, "class_code": "1A", "course_id": 1,
        "subject_id": 10, "credit_hours": 40, "average_1": mark,
    }
    grades = [row(1, 2020, 50.0), row(2, 2020, 50.0), row(3, 2021, 60.0), row(4, 2022, 60.0), row(5, 2022, 70.0), row(6, 2023, 80.0), row(7, 2024, 90.0)]
    lost = changes.awards_lost_to_later_terms(grade_rows(spark, grades)).collect()
    assert sorted((r.student_id, r.own_rank, r.own_award, r.lost_year, r.final_rank) for r in lost) == [
        (1, 1, 35.0, 2023, 5), (2, 1, 35.0, 2023, 5), (3, 1, 70.0, 2024, 4), (4, 2, 25.0, 2024, 4),  # shares rank 2 with student 3
    ]
    assert changes.awards_lost_to_later_terms(golden_grades(spark).limit(0)).isEmpty()
