"""Which grade rows count toward the merit average, and with which score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.columns import term_score
from laurel.operators.joins import bounded_broadcast
from laurel.policy import DEFAULT_POLICY, RankingPolicy


def eligibility_condition(policy: RankingPolicy = DEFAULT_POLICY) -> Column:
    """True for rows of a scored semester whose subject is not excluded in that semester.

    Built from literals so that the parquet reader can use it to skip data.
    """
    cond = None
    for sem in sorted(policy.score_by_semester):
        excluded = list(policy.excluded_subjects.get(sem, ()))
        term = F.col("semester") == F.lit(sem)
        if excluded:
            term = term & ~F.col("subject_id").isin(excluded)
        cond = term if cond is None else cond | term
    return cond


def eligible_subjects(df: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Keeps the rows that count toward the merit average under the fixed exclusion lists."""
    return df.filter(eligibility_condition(policy))


def eligible_subjects_by_table(
    df: DataFrame, excluded_subjects: DataFrame, policy: RankingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Keeps rows of a scored semester whose (semester, subject_id) is not listed in `excluded_subjects`.

    Repeated policy rows count once. The policy table is broadcast after a size check.
    """
    semesters = sorted(policy.score_by_semester)
    excluded = excluded_subjects.select(
        F.col("semester").cast("int").alias("semester"), F.col("subject_id").cast("int").alias("subject_id")
    ).distinct()
    return df.filter(F.col("semester").isin(semesters)).join(
        bounded_broadcast(excluded), on=["semester", "subject_id"], how="left_anti"
    )


def with_term_score(df: DataFrame, policy: RankingPolicy = DEFAULT_POLICY, name: str = "term_score") -> DataFrame:
    """Adds the score that counts for each row: average_1 in semester 1, final_average in semester 2."""
    return df.withColumn(name, term_score(policy.score_by_semester))
