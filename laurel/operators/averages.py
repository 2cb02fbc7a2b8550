"""Credit-hour-weighted term averages.

A student's term average is the sum over eligible subject rows of credit_hours x score, divided by a
denominator that belongs to the enrolment (student, course, year, class). By default that denominator is the
enrolment's eligible semester-1 hours when it has any, else its semester-2 hours, so a semester-2 average
can exceed 100. All sums are exact decimals; rounding happens once, half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.columns import (
    class_series,
    exact_score,
    fail_if,
    lift_units,
    round_ratio_units,
    text_key,
    units_to_double,
)
from laurel.operators.spellings import fold_partials, key_column
from laurel.policy import DEFAULT_POLICY, FIRST_AVAILABLE, RankingPolicy
from laurel.schema import RESULT_KEY

# Measures kept per result key and how partial results combine.
TERM_MEASURES = {"subject_count": "sum", "weighted": "sum", "hours": "sum"}

# Columns of a result key compared as numbers; the other two are text.
NUMBER_KEYS = ["student_id", "year", "semester", "course_id"]
TEXT_KEYS = ["student_name", "class_code"]
ENROLMENT_CLUSTER = ["student_id", "course_id", "year", "class_code"]


def spelling_totals(scored: DataFrame) -> DataFrame:
    """Per exact spelling of the result key: eligible rows, exact sum of credit_hours x score, and hours.

    `scored` holds eligible rows with a `term_score` column. A null score adds nothing to `weighted`, whose
    sum is null only when every score of the key is null. This is the only step that reads row-level data;
    it is a hash aggregation with a map-side combine.
    """
    return scored.groupBy(*RESULT_KEY).agg(
        F.count(F.lit(1)).alias("subject_count"),
        F.sum(F.col("credit_hours") * exact_score("term_score")).alias("weighted"),
        F.sum("credit_hours").alias("hours"),
    )


def merge_spelling_totals(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Adds two sets of spelling totals, as when new grade rows arrive."""
    both = older.select(*RESULT_KEY, *TERM_MEASURES).unionByName(newer.select(*RESULT_KEY, *TERM_MEASURES))
    return both.groupBy(*RESULT_KEY).agg(*[F.sum(m).alias(m) for m in TERM_MEASURES])


def fold_result_keys(totals: DataFrame) -> DataFrame:
    """Folds spelling totals into result keys whose names and class codes ignore case and trailing spaces.

    The output is hash-partitioned by enrolment, which the denominator window reuses.
    """
    return fold_partials(totals, NUMBER_KEYS, TEXT_KEYS, TERM_MEASURES, cluster_by=ENROLMENT_CLUSTER)


def with_denominator(results: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds each enrolment's eligible hours per semester (`hours_<s>`) and the `denominator` it divides by.

    A window over the enrolment on folded result keys: one row per student, name and term, never per grade
    row. A zero denominator fails the job, naming the enrolment.
    """
    enrolment = Window.partitionBy("student_id", "course_id", "year", key_column("class_code"))
    semesters = sorted(policy.score_by_semester)
    out = results
    for sem in semesters:
        out = out.withColumn(f"hours_{sem}", F.sum(F.when(F.col("semester") == sem, F.col("hours"))).over(enrolment))
    if policy.denominator == FIRST_AVAILABLE:
        denominator = F.coalesce(*[F.col(f"hours_{s}") for s in semesters])
    else:
        own = Window.partitionBy("student_id", "course_id", "year", key_column("class_code"), "semester")
        denominator = F.sum("hours").over(own)
    out = out.withColumn("denominator", denominator)
    message = F.concat(
        F.lit("merit ranking: zero credit-hour denominator for enrolment student_id="),
        F.col("student_id").cast("string"), F.lit(" course_id="), F.col("course_id").cast("string"),
        F.lit(" year="), F.col("year").cast("string"), F.lit(" class_code="), F.col("class_code"),
    )
    return out.filter(fail_if(F.col("denominator") == 0, message))


def with_rounded_scores(results: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds the merit average and the access score, each rounded half up from the exact sum.

    merit_units: the average in 10**-average_scale units, the value ranks compare.
    merit_average: the same as a double. access_score: the unrounded average / 10 rounded to access_scale
    places, lifted to access_target inside [access_floor, access_target). The two are rounded independently
    from the exact value, never one from the other. raw_average is the unrounded average.
    """
    merit_units = round_ratio_units("weighted", "denominator", policy.average_scale)
    access_raw = round_ratio_units("weighted", F.col("denominator") * F.lit(10), policy.access_scale)
    access_units = lift_units(access_raw, policy.access_floor, policy.access_target, policy.access_scale)
    return (
        results.withColumn("merit_units", merit_units)
        .withColumn("merit_average", units_to_double("merit_units", policy.average_scale))
        .withColumn("access_score", units_to_double(access_units, policy.access_scale))
        .withColumn("lifted", F.coalesce(access_raw != access_units, F.lit(False)))
        .withColumn("raw_average", F.col("weighted").cast("double") / F.col("denominator").cast("double"))
        .withColumn("series", class_series(text_key("class_code")))
        .withColumn("subject_count", F.col("subject_count").cast("int"))
    )


def term_results(totals: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """From spelling totals to one row per result key with its denominator and rounded scores."""
    return with_rounded_scores(with_denominator(fold_result_keys(totals), policy), policy)
