"""Uploads that correct stored grades, repeated loads, and databases that are built anew."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import grade_rows
from laurel import jobs
from laurel.schema import GRADE_COLUMNS
from laurel.sources.tables import read_table
from sheets import cells, tables, upload
from test_against_sql import normalise


def rows_of(df, columns=("row_id", *GRADE_COLUMNS)):
    return sorted((normalise(tuple(r)) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture()
def college(spark, scratch):
    """A folder of tables with the given uploads and stored grades."""

    def make(uploads, grades):
        files, rows = tables(spark, uploads)
        folder = f"{scratch}/college-{uuid.uuid4().hex}"
        for name, df in (("sheet_files", files), ("sheet_rows", rows), ("grades", grade_rows(spark, grades))):
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


STORED = {"student_id": 100, "year": 2024, "semester": 1, "class_code": "1a ", "course_id": 189, "subject_id": 10, "average_1": 10.0}


def marks(df):
    return sorted((r.student_id, r.subject_id, r.average_1) for r in df.collect())


def test_corrections_replace_results_once(spark, scratch, college):
    stored = [STORED, {**STORED, "row_id": 2}, {**STORED, "row_id": 3, "subject_id": 11}, {**STORED, "row_id": 4, "student_id": 0}]
    first = upload(1, [cells(average_1="20"), cells(average_1="21"), cells(student_id=None, average_1="22")], day=2)
    older = upload(2, [cells(average_1="30"), cells(subject_id="12", average_1="31")], day=1)
    target = f"{scratch}/store"
    merged = jobs.merge_grade_corrections(spark, college([first, older], stored), target)
    # The first upload is newer; both of its rows of subject 10 count, and rows without a student_id stay apart.
    expected = [(0, 10, 10.0), (0, 10, 22.0), (100, 10, 20.0), (100, 10, 21.0), (100, 11, 10.0), (100, 12, 31.0)]
    assert marks(merged) == expected
    assert merged.select("row_id").distinct().count() == 6
    before = rows_of(merged)
    assert rows_of(jobs.merge_grade_corrections(spark, college([first, older], stored), target)) == before
    # A workbook that arrives late but was uploaded earlier replaces nothing newer; a new version of a file does.
    late = upload(3, [cells(average_1="40"), cells(subject_id="11", average_1="41")], day=1)
    again = upload(4, [cells(subject_id="13", average_1="50")], name=first[0][1], day=3)
    merged = jobs.merge_grade_corrections(spark, college([first, older, late, again], stored), target)
    assert marks(merged) == [(0, 10, 10.0), (100, 10, 40.0), (100, 11, 41.0), (100, 12, 31.0), (100, 13, 50.0)]
    known = {row[0] for row in before}
    new = [r.row_id for r in merged.collect() if r.average_1 >= 40]
    assert len(set(new)) == 3 and min(new) > max(known)


def test_a_failed_ranking_leaves_the_rebuilt_grades(spark, college):
    name = f"college_{uuid.uuid4().hex[:8]}"
    with pytest.raises(Exception, match="zero credit-hour denominator"):
        jobs.rebuild_from_workbooks(spark, college([upload(1, [cells(credit_hours="0")])], []), name)
    assert spark.table(f"{name}.grades").count() == 1 and spark.table(f"{name}.ranking").count() == 0
    jobs.rebuild_from_workbooks(spark, college([upload(1, [cells()])], []), name)
    assert spark.table(f"{name}.grades").count() == 1 and spark.table(f"{name}.ranking").count() == 1
    spark.sql(f"DROP DATABASE {name} CASCADE")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listed_faults_are_those_that_reject(spark, scale):
    folder = data_dir(scale)
    faults = jobs.rejected_upload_errors(spark, folder).groupBy("file_id").agg(
        F.count_if(F.col("problem") == "bad_number").alias("bad"), F.count_if(F.col("problem") == "too_long").alias("long")
    )
    checks = jobs.validate_grade_sheets(spark, folder).filter("NOT accepted")
    assert sorted(map(tuple, faults.collect())) == sorted(
        (r.file_id, r.bad_number_cells, r.overlong_cells) for r in checks.collect()
    )


def test_series_ignore_case_and_blanks(spark):
    from laurel.plans.merit import award_cutoffs_by_cohort, cohort_tie_groups, merit_ranking

    codes = ["", "  ", "b1", "B2", "b3 ", " 1"]
    grades = grade_rows(spark, [{"student_id": i, "semester": 1, "credit_hours": 40, "class_code": c, "average_1": 50.0 + i} for i, c in enumerate(codes, 1)])
    ranks = {r.student_id: r.merit_rank for r in merit_ranking(grades).collect()}
    assert ranks == {1: 2, 2: 1, 3: 3, 4: 2, 5: 1, 6: 1}
    groups = [(r.series, r.merit_rank, r.members) for r in cohort_tie_groups(grades).collect()]
    assert sorted(groups) == [("", 1, 1), ("", 2, 1), (" ", 1, 1), ("B", 1, 1), ("B", 2, 1), ("B", 3, 1)]
    cutoffs = {r.series: (r.first_average, r.second_average, r.third_average, r.cutoff) for r in award_cutoffs_by_cohort(grades).collect()}
    assert cutoffs == {"": (52.0, 51.0, None, 51.0), " ": (56.0, None, None, 56.0), "B": (55.0, 54.0, 53.0, 53.0)}
