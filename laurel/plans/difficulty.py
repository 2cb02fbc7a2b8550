"""How strictly each subject is marked, allowing for how strong its students are elsewhere.

Every score is explained as m + a(student) + b(subject). The three are chosen to make the sum of squared differences,
plus the squares of all a and b, as small as possible. For given b the best m and a follow at once, which leaves linear
equations in b alone. They are solved by conjugate gradients: each step sends one number per subject to its students and
back, as a join, a window per student and a grouped sum. No step holds all students or subjects in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.plans.merit import scored_rows
from laurel.policy import DEFAULT_POLICY, RankingPolicy
from laurel.session import materialize

RELATIVE_ERROR = 1e-4
_ROUNDING = 1e-14  # a remainder this small beside the first one is only rounding


def _results_by_student(scored: DataFrame) -> DataFrame:
    """Per student and subject: results, total score, and `weight`, the results over all of the student's plus one."""
    score = F.col("term_score")
    usable = (F.col("student_id") != 0) & (F.col("subject_id") != 0) & (F.abs(score) < float("inf"))
    taken = scored.filter(usable).groupBy("student_id", "subject_id").agg(
        F.count(F.lit(1)).alias("results"), F.sum(score).alias("total"))
    student = Window.partitionBy("student_id")
    return taken.withColumn("weight", F.col("results") / (F.sum("results").over(student) + 1))


def _through_students(taken: DataFrame, value: F.Column) -> DataFrame:
    """Per subject, the weighted sum over its students of their own sums of `value` over all their subjects."""
    sums = taken.withColumn("student_sum", F.sum(value).over(Window.partitionBy("student_id")))
    return sums.groupBy("subject_id").agg(F.sum(F.col("weight") * F.col("student_sum")).alias("through_students"))


def _sums(df: DataFrame, **columns: F.Column) -> dict[str, float]:
    return df.agg(*[F.sum(c).alias(name) for name, c in columns.items()]).first().asDict()


def subject_difficulty(
    grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY, relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Per subject: results, plain_average and fair_average, the score a student of average strength would get.

    Uses the rows that count toward the merit ranking, repeats included. Rows with a student or subject that is 0 or
    null, or a score that is null or not finite, are left out; without any other rows the result is empty.
    `relative_error` bounds the error of each fair average.
    """
    taken = materialize(_results_by_student(scored_rows(grades, policy)), "results-by-student")
    subjects = taken.groupBy("subject_id").agg(
        F.sum("results").alias("results"), F.sum("total").alias("total"), F.sum("weight").alias("weight"),
        F.sum(F.col("total") * F.col("weight") / F.col("results")).alias("weighted_total"),
    )
    subjects = materialize(subjects.join(_through_students(taken, F.col("total")), "subject_id"), "subjects")
    weights = _sums(subjects, weight=F.col("weight"), total=F.col("weighted_total"))
    if not weights["weight"]:
        return subjects.select("subject_id", "results", *[F.lit(0.0).alias(c) for c in ("plain_average", "fair_average")])
    mean = weights["total"] / weights["weight"]  # m, while every b is 0

    # `offset` is b so far, `rest` what the equations still lack, `step` the direction of the next change.
    scale = F.col("results") + 1
    rest = F.col("total") - F.col("through_students") - F.lit(mean) * F.col("weight")
    state = subjects.select("subject_id", "results", "total", "weight", F.lit(0.0).alias("offset"), rest.alias("rest"))
    state = state.withColumn("step", F.col("rest") / scale)
    first = None
    while True:
        now = _sums(
            state, rest=F.col("rest") * F.col("rest"), scaled=F.col("rest") * F.col("rest") / scale,
            offset=F.col("weight") * F.col("offset"), step=F.col("weight") * F.col("step"),
        )
        fair = F.lit(mean - now["offset"] / weights["weight"]) + F.col("offset")
        first = first or now["rest"]
        # No b is further from its solution than the length of `rest`, and m no further than the worst b.
        smallest = state.agg(F.min(F.abs(fair))).first()[0]
        if 2 * now["rest"] ** 0.5 <= relative_error / 2 * smallest or now["rest"] <= _ROUNDING**2 * first:
            return state.select(
                "subject_id", "results", (F.col("total") / F.col("results")).alias("plain_average"), fair.alias("fair_average"))
        sent = taken.join(state.select("subject_id", "step"), "subject_id")
        answers = state.join(_through_students(sent, F.col("results") * F.col("step")), "subject_id")
        pull = scale * F.col("step") - F.col("through_students") - F.lit(now["step"] / weights["weight"]) * F.col("weight")
        answers = materialize(answers.withColumn("pull", pull).drop("through_students"), "subject-offsets")
        length = now["scaled"] / _sums(answers, pull=F.col("step") * F.col("pull"))["pull"]
        moved = answers.withColumn("offset", F.col("offset") + F.lit(length) * F.col("step")).withColumn(
            "rest", F.col("rest") - F.lit(length) * F.col("pull"))
        turn = _sums(moved, scaled=F.col("rest") * F.col("rest") / scale)["scaled"] / now["scaled"]
        state = moved.withColumn("step", F.col("rest") / scale + F.lit(turn) * F.col("step")).drop("pull")
