"""Table layouts of the grade store and the merit ranking.

`grades` holds one row per loaded spreadsheet row (student, term, subject); `ranking` holds one row per
student, name and term with the weighted average, the rank in its cohort, the scholarship share and the
learning-platform access score.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spreadsheet header -> grades column, in sheet order (RM first, Resultado last).
SHEET_HEADERS: dict[str, str] = {
    "RM": "student_id",
    "Nome": "student_name",
    "Ano": "year",
    "Semestre": "semester",
    "Turma": "class_code",
    "CodigoCurso": "course_id",
    "NomeCurso": "course_name",
    "CodigoDisciplina": "subject_id",
    "Disciplina": "subject_name",
    "CH": "credit_hours",
    "Nac1": "nac_1",
    "PS1": "ps_1",
    "Media1": "average_1",
    "Nac2": "nac_2",
    "PS2": "ps_2",
    "Media2": "average_2",
    "MediaParcial": "partial_average",
    "NotaExame": "exam_score",
    "MediaFinal": "final_average",
    "Resultado": "outcome",
}

# Name of the grade sheet inside a workbook.
GRADE_SHEET = "Notas"

GRADE_COLUMNS: list[str] = list(SHEET_HEADERS.values())

INT_COLUMNS: list[str] = ["student_id", "year", "semester", "course_id", "subject_id", "credit_hours"]
SCORE_COLUMNS: list[str] = [
    "nac_1", "ps_1", "average_1", "nac_2", "ps_2", "average_2",
    "partial_average", "exam_score", "final_average",
]
TEXT_COLUMNS: list[str] = ["student_name", "class_code", "course_name", "subject_name", "outcome"]
NUMERIC_COLUMNS: list[str] = [c for c in GRADE_COLUMNS if c in INT_COLUMNS or c in SCORE_COLUMNS]

# Longest text each text column may hold, in characters.
TEXT_LIMITS: dict[str, int] = {
    "student_name": 255,
    "class_code": 10,
    "course_name": 255,
    "subject_name": 255,
    "outcome": 30,
}

# What a blank cell becomes when a sheet is loaded.
FILL_DEFAULTS: dict[str, object] = {
    **{c: 0 for c in INT_COLUMNS},
    **{c: 0.0 for c in SCORE_COLUMNS},
    **{c: "" for c in TEXT_COLUMNS},
}


def _type_of(column: str) -> T.DataType:
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in SCORE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# The 20 grade columns, typed; scores may be null when written around the loader.
GRADE_FIELDS: list[T.StructField] = [
    T.StructField(c, _type_of(c), c in SCORE_COLUMNS or c == "outcome") for c in GRADE_COLUMNS
]

GRADES_SCHEMA = T.StructType([T.StructField("row_id", T.LongType(), False), *GRADE_FIELDS])

RESULT_KEY: list[str] = ["student_id", "student_name", "year", "semester", "class_code", "course_id"]
ENROLMENT_KEY: list[str] = ["student_id", "course_id", "year", "class_code"]

RANKING_COLUMNS: list[str] = [
    *RESULT_KEY, "subject_count", "merit_average", "merit_rank", "award_pct", "access_score",
]

# Stored ranking layout: row_id first, course_id last (it was added after the first release).
RANKING_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("student_id", T.IntegerType(), False),
    T.StructField("student_name", T.StringType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("semester", T.IntegerType(), False),
    T.StructField("class_code", T.StringType(), False),
    T.StructField("subject_count", T.IntegerType(), True),
    T.StructField("merit_average", T.DoubleType(), True),
    T.StructField("merit_rank", T.IntegerType(), True),
    T.StructField("award_pct", T.DoubleType(), True),
    T.StructField("access_score", T.DoubleType(), True),
    T.StructField("course_id", T.IntegerType(), False),
])

# The ranking layout before course_id was added.
RANKING_SCHEMA_WITHOUT_COURSE = T.StructType([f for f in RANKING_SCHEMA.fields if f.name != "course_id"])

# Columns the ranking reads from grades; everything else is pruned at the scan.
RANKING_INPUT_COLUMNS: list[str] = [
    "student_id", "student_name", "year", "semester", "class_code", "course_id",
    "subject_id", "credit_hours", "average_1", "final_average",
]
