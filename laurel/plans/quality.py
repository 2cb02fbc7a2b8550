"""Data checks on the stored grades that bear on the ranking, and catalogs derived from them.

Grades are denormalised spreadsheet rows: the same student may be spelled several ways, class codes vary in
case and trailing spaces, whole blocks may be loaded twice, and blanks were loaded as 0, '' or 0.0. These
jobs find such rows before a ranking run, and derive course and subject lists from the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.columns import term_score, text_key
from laurel.operators.eligibility import eligibility_condition
from laurel.operators.spellings import fold_spellings, key_column
from laurel.policy import DEFAULT_POLICY, RankingPolicy
from laurel.schema import GRADE_COLUMNS


def duplicate_grade_rows(grades: DataFrame) -> DataFrame:
    """Groups of grade rows equal in all 20 columns but row_id (nulls equal), with two or more rows."""
    groups = grades.groupBy(*GRADE_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_row_id", "copies", "student_id", "course_id", "year", "semester", "subject_id"
    )


def name_spelling_conflicts(grades: DataFrame) -> DataFrame:
    """Student ids written with two or more names, compared ignoring case and trailing spaces.

    names: the smallest raw spelling of each name, sorted. The list has one entry per distinct name of one
    student, so it stays small however many rows the student has.
    """
    names = fold_spellings(grades, ["student_id"], ["student_name"], {})
    return names.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sort_array(F.collect_list("student_name")).alias("names"),
    ).filter(F.col("spellings") >= 2)


def class_code_variants(grades: DataFrame) -> DataFrame:
    """Enrolments whose class code occurs in two or more exact spellings differing in case or trailing spaces."""
    per_spelling = grades.groupBy("student_id", "course_id", "year", "class_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    folded = per_spelling.withColumn(key_column("class_code"), text_key("class_code")).groupBy(
        "student_id", "course_id", "year", key_column("class_code")
    ).agg(
        F.min("class_code").alias("class_code"),
        F.sort_array(F.collect_list("class_code")).alias("spellings"),
        F.sum("rows").alias("rows"),
    )
    return folded.filter(F.size("spellings") >= 2).select(
        "student_id", "course_id", "year", "class_code", "spellings", "rows"
    )


def grade_quality_report(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per course: rows, repeated rows, blank students, zero hours, unknown semesters, null and odd scores.

    One pass: rows are grouped on all 20 columns (which finds repeats), every flag is a function of those
    columns, and the groups are then summed per course.
    """
    groups = grades.groupBy(*GRADE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    score = term_score(policy.score_by_semester)
    return groups.groupBy("course_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("duplicate_rows"),
        F.sum(_rows_where(F.col("student_id") == 0)).alias("blank_student_rows"),
        F.sum(_rows_where(F.col("credit_hours") == 0)).alias("zero_hour_rows"),
        F.sum(_rows_where(~F.col("semester").isin(sorted(policy.score_by_semester)))).alias("unknown_semester_rows"),
        F.sum(_rows_where(eligibility_condition(policy) & score.isNull())).alias("null_score_rows"),
        F.sum(_rows_where((score < 0) | (score > 100))).alias("out_of_range_rows"),
    ).select(
        "course_id",
        *[F.col(c).cast("long").alias(c) for c in (
            "rows", "duplicate_rows", "blank_student_rows", "zero_hour_rows", "unknown_semester_rows",
            "null_score_rows", "out_of_range_rows",
        )],
    )


def _rows_where(condition):
    """Rows of a group of identical rows (`n`) that meet `condition`, else 0."""
    return F.when(condition, F.col("n")).otherwise(F.lit(0))


def course_catalog(grades: DataFrame) -> DataFrame:
    """Courses of grades: prevailing name, number of exact spellings, rows and distinct students."""
    names = grades.groupBy("course_id", "course_name").agg(F.count(F.lit(1)).alias("n"))
    summary = names.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("course_name").alias("v"))).getField("v").alias(
            "course_name"
        ),
    )
    students = grades.select("course_id", "student_id").distinct().groupBy("course_id").agg(
        F.count(F.lit(1)).alias("students")
    )
    return summary.join(students, "course_id").select("course_id", "course_name", "spellings", "rows", "students")


def subject_catalog(grades: DataFrame) -> DataFrame:
    """Subjects of grades: prevailing name and credit hours, rows, and the number of courses teaching it.

    One scan counts the distinct combinations; each then counts once for its name, its hours and its course.
    """
    combined = grades.groupBy("subject_id", "subject_name", "credit_hours", "course_id").agg(F.count(F.lit(1)).alias("n"))
    fact = lambda name, text, number: F.struct(
        F.lit(name).alias("fact"), text.cast("string").alias("text"), number.cast("int").alias("number")
    )
    nothing = F.lit(None)
    facts = F.array(
        fact("name", F.col("subject_name"), nothing), fact("hours", nothing, F.col("credit_hours")), fact("course", nothing, F.col("course_id"))
    )
    counts = combined.select("subject_id", "n", F.explode(facts).alias("_")).groupBy("subject_id", "_").agg(F.sum("n").alias("n"))
    of = lambda fact, value: F.when(F.col("_.fact") == fact, value)
    most = lambda fact, value: F.min(of(fact, F.struct(-F.col("n"), F.col(value).alias("value"))))["value"]
    return counts.groupBy("subject_id").agg(
        most("name", "_.text").alias("subject_name"), most("hours", "_.number").alias("credit_hours"),
        F.sum(of("name", F.col("n"))).alias("rows"), F.count(of("course", F.lit(1))).alias("courses"),
    )


def approx_distinct_students_by_course(grades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct students per course (HyperLogLog++), within a few `relative_error` of the count."""
    return grades.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd=relative_error).cast("double").alias("students")
    )
