"""Invented workbook uploads for loader tests (names and marks are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from laurel.schema import GRADE_COLUMNS, SHEET_HEADERS

HEADERS = list(SHEET_HEADERS)

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("sheet_names", T.ArrayType(T.StringType()), False),
    T.StructField("header", T.ArrayType(T.StringType()), False),
    T.StructField("uploaded_at", T.TimestampType(), False),
])
ROWS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("sheet_name", T.StringType(), False),
    T.StructField("row_number", T.IntegerType(), False),
    *[T.StructField(c, T.StringType(), True) for c in GRADE_COLUMNS],
])


def cells(**overrides: str | None) -> dict:
    """One complete grade row as sheet text."""
    base = {
        "student_id": "100", "student_name": "Ana Lima", "year": "2024", "semester": "1", "class_code": "1A",
        "course_id": "189", "course_name": "Engenharia", "subject_id": "10", "subject_name": "Cálculo",
        "credit_hours": "80", "nac_1": "70", "ps_1": "80.5", "average_1": "77.45", "nac_2": "60", "ps_2": "65",
        "average_2": "62.5", "partial_average": "70", "exam_score": "0", "final_average": "70",
        "outcome": "APROVADO",
    }
    base.update(overrides)
    return base


def upload(file_id: int, rows: list[dict], name: str | None = None, sheets=("Notas",), header=None,
           day: int = 1, extra_sheet_rows: list[tuple[str, dict]] = ()):
    """(files row, sheet rows) of one upload."""
    when = dt.datetime(2024, 3, day, 12, 0, 0)
    files_row = (file_id, name or f"notas/c/2024-1/x/{file_id}.xls", list(sheets), list(header or HEADERS), when)
    sheet = [(file_id, "Notas", i, *[r.get(c) for c in GRADE_COLUMNS]) for i, r in enumerate(rows, start=1)]
    sheet += [(file_id, s, i, *[r.get(c) for c in GRADE_COLUMNS])
              for i, (s, r) in enumerate(extra_sheet_rows, start=1)]
    return files_row, sheet


def tables(spark: SparkSession, uploads: list) -> tuple[DataFrame, DataFrame]:
    files = [u[0] for u in uploads]
    rows = [r for u in uploads for r in u[1]]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA)
