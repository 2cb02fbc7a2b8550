"""Transcripts: what each student has taken, passed and still has to pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.schema import GRADE_COLUMNS

ENTRY = ["year", "semester", "course_id", "subject_id", "subject_name", "credit_hours", "final_average", "outcome"]
PASSED = "APROVADO"


def _hours_of_each_subject(passed: Column) -> Column:
    """The sum over subjects of their greatest credit hours; `passed` has (subject_id, credit_hours), greatest first."""
    start = F.struct(F.lit(None).cast("int").alias("subject"), F.lit(0).cast("long").alias("hours"))
    add = lambda total, row: F.struct(
        row["subject_id"].alias("subject"),
        (total["hours"] + F.when(row["subject_id"].eqNullSafe(total["subject"]), 0).otherwise(row["credit_hours"])).alias("hours"),
    )
    return F.aggregate(passed, start, add, lambda total: total["hours"])


def student_transcripts(grades: DataFrame) -> DataFrame:
    """One row per student: the latest name, all entries in order of term, the credit hours earned and the subjects
    without a passed entry.

    Rows equal in all columns but row_id count once. A subject's hours count once, however often it was passed. Rows
    without a student_id are left out, and entries without a subject_id are only listed.
    """
    rows = grades.filter("student_id != 0").groupBy(*GRADE_COLUMNS).agg(F.min("row_id").alias("row_id"))
    subject = F.when(F.col("subject_id") != 0, F.col("subject_id"))
    passed = subject.isNotNull() & (F.upper(F.trim("outcome")) == PASSED)
    order = ["year", "semester", "subject_id", "row_id"]
    students = rows.groupBy("student_id").agg(
        F.max_by("student_name", "row_id").alias("student_name"),
        F.sort_array(F.collect_list(F.struct(*order, F.struct(*ENTRY).alias("entry")))).alias("_entries"),
        F.collect_set(subject).alias("_subjects"),
        F.sort_array(F.collect_set(F.when(passed, F.struct("subject_id", "credit_hours"))), asc=False).alias("_passed"),
    )
    return students.select(
        "student_id", "student_name",
        F.transform("_entries", lambda e: e["entry"]).alias("entries"),
        _hours_of_each_subject(F.col("_passed")).alias("hours_earned"),
        F.sort_array(F.array_except("_subjects", F.col("_passed.subject_id"))).alias("open_subjects"),
    )
