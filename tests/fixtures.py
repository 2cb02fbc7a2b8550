"""Small invented grade tables with exact expected rankings (all names and marks are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GOLDEN_COLUMNS = [
    "student_id", "student_name", "year", "semester", "class_code", "course_id", "subject_id", "credit_hours",
    "average_1", "final_average",
]

# Each line: student, name, year, semester, class, course, subject, hours, average_1, final_average.
GOLDEN_ROWS = """
1,Ana,2024,1,1A,189,10,80,90,0
1,Ana,2024,1,1A,189,11,40,60,0
1,Ana,2024,1,1A,189,448,40,0,0
1,Ana,2024,1,1A,189,2627,40,0,0
2,Bia,2024,1,1B,189,10,80,80,0
2,Bia,2024,1,1B,189,3528,40,0,0
3,Caio,2024,1,1A,189,10,80,77.5,0
4,Davi,2024,1,1A,189,10,80,77.4,0
5,Eva,2024,1,1A,189,10,80,50,0
6,Fabi,2024,2,2A,189,10,80,10,100
6,Fabi,2024,2,2A,189,2627,40,10,70
6,Fabi,2024,2,2A,189,441,40,10,0
7,Gil,2024,1,1A,200,10,40,60,0
7,Gil,2024,2,1A,200,11,80,0,60
8,Hugo,2023,1,1A,201,10,40,88,0
9,Iris,2024,1,1A,201,10,40,88,0
10,Joel,2024,2,1B,201,10,40,0,88
11,Kim,2024,1,1A,202,10,40,80,0
11,Kim,2024,1,1A,202,11,40,,0
12,Lia,2024,1,1A,202,10,40,,0
13,Max,2024,0,1A,202,10,40,99,99
14,Noa,2024,1,1A,202,441,40,99,99
15,Otto,2024,1,1A,203,10,40,77.4496,0
16,Pia,2024,1,1A,203,10,40,77.4504,0
17,Rui,2024,1,1A,204,10,40,80,0
17,Ruy,2024,1,1A,204,11,40,60,0
18,Sol,2024,1,1A,205,10,40,79.9,0
18,Sol,2024,1,1A,205,10,40,79.9,0
"""

# Expected ranking: student, name, year, semester, class, course, subjects, average, rank, award, access.
GOLDEN_RANKING = """
1,Ana,2024,1,1A,189,2,80,1,35,8
2,Bia,2024,1,1B,189,1,80,1,35,8
3,Caio,2024,1,1A,189,1,77.5,2,50,8
4,Davi,2024,1,1A,189,1,77.4,3,30,7.74
5,Eva,2024,1,1A,189,1,50,4,,5
6,Fabi,2024,2,2A,189,2,90,1,70,9
7,Gil,2024,2,1A,200,1,120,1,70,12
7,Gil,2024,1,1A,200,1,60,2,50,6
8,Hugo,2023,1,1A,201,1,88,1,23.33,8.8
9,Iris,2024,1,1A,201,1,88,1,23.33,8.8
10,Joel,2024,2,1B,201,1,88,1,23.33,8.8
11,Kim,2024,1,1A,202,2,40,1,70,4
12,Lia,2024,1,1A,202,1,,2,50,
15,Otto,2024,1,1A,203,1,77.45,1,35,7.74
16,Pia,2024,1,1A,203,1,77.45,1,35,8
17,Rui,2024,1,1A,204,1,40,1,70,4
17,Ruy,2024,1,1A,204,1,30,2,50,3
18,Sol,2024,1,1A,205,2,79.9,1,70,8
"""

INT = T.IntegerType()
DBL = T.DoubleType()
STR = T.StringType()
GOLDEN_SCHEMA = T.StructType([
    T.StructField(name, kind) for name, kind in zip(
        GOLDEN_COLUMNS, [INT, STR, INT, INT, STR, INT, INT, INT, DBL, DBL]
    )
])


def _value(text: str, kind: T.DataType):
    if text == "":
        return None
    if isinstance(kind, T.IntegerType):
        return int(text)
    if isinstance(kind, T.DoubleType):
        return float(text)
    return text


def parse(lines: str, kinds: list[T.DataType]) -> list[tuple]:
    rows = []
    for line in lines.strip().splitlines():
        cells = line.split(",")
        rows.append(tuple(_value(c, k) for c, k in zip(cells, kinds)))
    return rows


def golden_grades(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(parse(GOLDEN_ROWS, [f.dataType for f in GOLDEN_SCHEMA]), GOLDEN_SCHEMA)


def golden_ranking() -> list[tuple]:
    return parse(GOLDEN_RANKING, [INT, STR, INT, INT, STR, INT, INT, DBL, INT, DBL, DBL])


def grade_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Full-width grade rows (the 20 columns plus row_id) from partial dicts; missing cells get defaults."""
    from laurel.schema import FILL_DEFAULTS, GRADES_SCHEMA

    full = []
    for i, row in enumerate(rows, start=1):
        record = {"row_id": i, **FILL_DEFAULTS, **row}
        full.append(tuple(record[f.name] for f in GRADES_SCHEMA.fields))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in GRADES_SCHEMA.fields])
    return spark.createDataFrame(full, schema)
