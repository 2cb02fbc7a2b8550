"""Point lookups on grades and on the published ranking.

Equality filters on a stored column reach the parquet reader, which skips row groups (and, with the lookup
layout written by `write_lookup_layout`, whole partitions and files). Class codes are matched ignoring case
and trailing spaces; that predicate is evaluated on the rows, with the reader still pruning columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.columns import text_key

# Columns the ranking reads from grades.
RANKING_SCAN_COLUMNS = [
    "row_id", "student_id", "course_id", "subject_id", "class_code", "credit_hours", "average_1", "final_average",
]


def scan_grade_columns(grades: DataFrame) -> DataFrame:
    """The ranking-relevant columns of grades; only these are read from storage."""
    return grades.select(*RANKING_SCAN_COLUMNS)


def rows_with(table: DataFrame, column: str, value: object) -> DataFrame:
    """All rows of `table` whose `column` equals `value`."""
    return table.filter(F.col(column) == F.lit(value))


def class_code_bounds(class_code: str) -> tuple[str, str] | None:
    """A range of raw values holding every spelling of an ASCII class code that differs in case or trailing
    spaces: from its upper-case form to its lower-case form followed by the highest character.

    The range lets the parquet reader skip row groups by their min/max statistics; it is only used for ASCII
    codes, where every upper-case letter sorts before its lower-case form.
    """
    base = class_code.rstrip(" ")
    if not base.isascii():
        return None
    return base.upper(), base.lower() + "\uffff"


def rows_with_class(table: DataFrame, class_code: str) -> DataFrame:
    """All rows whose class code equals `class_code` ignoring case and trailing spaces."""
    exact = text_key("class_code") == text_key(F.lit(class_code))
    bounds = class_code_bounds(class_code)
    if bounds is None:
        return table.filter(exact)
    low, high = bounds
    return table.filter((F.col("class_code") >= F.lit(low)) & (F.col("class_code") <= F.lit(high)) & exact)


def grades_by_student(grades: DataFrame, student_id: int) -> DataFrame:
    return rows_with(grades, "student_id", student_id)


def grades_by_course(grades: DataFrame, course_id: int = 189) -> DataFrame:
    return rows_with(grades, "course_id", course_id)


def grades_by_subject(grades: DataFrame, subject_id: int = 441) -> DataFrame:
    return rows_with(grades, "subject_id", subject_id)


def grades_by_class(grades: DataFrame, class_code: str) -> DataFrame:
    return rows_with_class(grades, class_code)


def ranking_by_student(ranking: DataFrame, student_id: int) -> DataFrame:
    return rows_with(ranking, "student_id", student_id)


def ranking_by_course(ranking: DataFrame, course_id: int = 189) -> DataFrame:
    return rows_with(ranking, "course_id", course_id)


def ranking_by_class(ranking: DataFrame, class_code: str) -> DataFrame:
    return rows_with_class(ranking, class_code)
