"""A copy of grades without real students, on which the ranking works as on the original.

Stand-ins come from a secret that is drawn anew for each copy and kept nowhere, so nobody can compute them from a list of
students. They need no table of who is who, and a task that runs again makes the same ones.
"""

from __future__ import annotations

import hashlib
import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.columns import text_key
from laurel.operators.row_ids import assign_row_ids
from laurel.schema import GRADE_COLUMNS

ROUNDS = 10


def _digest(secret: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(secret), *[p.cast("string") for p in parts]), 256)


def permuted(number: Column, secret: str) -> Column:
    """Another int for each int, in an order that only `secret` tells: a Feistel network over its two halves."""

    # For each turn, a random 16-bit key for each value of a half.
    keys = [np.frombuffer(hashlib.shake_256(f"{secret}|{turn}".encode()).digest(2 << 16), "<u2") for turn in range(ROUNDS)]

    @F.arrow_udf("int")
    def swapped(numbers: pa.Array) -> pa.Array:
        bits = numbers.fill_null(0).to_numpy(zero_copy_only=False).astype("int32").view("uint32")
        left, right = (bits >> 16).astype("uint16"), bits.astype("uint16")
        for key in keys:
            left, right = right, left ^ key[right]
        joined = (left.astype("uint32") << 16 | right).view("int32")
        return pa.array(joined, mask=numbers.is_null().to_numpy(zero_copy_only=False))

    return swapped(number)


def pseudonymised_grades(grades: DataFrame, secret: str | None = None) -> DataFrame:
    """`grades` with stand-ins for student_id and student_name, and with new row_ids in random order.

    student_id 0 and blank names, which stand for nobody, stay blank. Names of one student_id that differ only in case
    or trailing spaces get one stand-in. Rows are stored in the new order, so that their place tells nothing either.
    """
    secret = secret or secrets.token_hex(32)
    student = permuted(F.col("student_id"), secret)
    # 0 keeps its place, so the id that would become 0 takes the stand-in that 0 would have had.
    stand_in = F.when(F.col("student_id") == 0, 0).when(student == 0, permuted(F.lit(0), secret)).otherwise(student)
    name = text_key("student_name")
    copy = grades.withColumns({
        "_order": F.xxhash64(_digest(secret, F.lit("row"), F.col("row_id"))),
        "student_name": F.when(name == "", "").otherwise(F.substring(_digest(secret, F.lit("name"), F.col("student_id"), name), 1, 32)),
        "student_id": stand_in,
    })
    # Dealt out by a random number, rows are in random order without the second pass that finding ranges would take.
    shuffled = copy.select("_order", *GRADE_COLUMNS).repartition("_order").sortWithinPartitions("_order")
    return assign_row_ids(shuffled, None).select("row_id", *GRADE_COLUMNS)
