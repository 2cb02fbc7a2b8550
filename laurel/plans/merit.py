"""The merit ranking and the views derived from its steps.

merit_ranking turns grade rows into one row per student, name and term (the result key): the number of
eligible subject rows, the credit-hour-weighted average rounded to 3 places, the dense rank of that average
within the cohort (course and series by default), the scholarship share of ranks 1-3, and the 0-10 access
score for the learning platform.

Plan: one pruned, filtered scan of grades; a hash aggregation per exact spelling of the result key; one
exchange by enrolment, reused by the folding aggregate and the denominator window; the per-student results
written once to the checkpoint folder; a small aggregation of distinct averages per cohort with its rank
window; a join back on (cohort, average), sized by the planner from the written files. No Python runs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.columns import class_series, exact_score, text_key, units_to_double
from laurel.operators.averages import spelling_totals, term_results
from laurel.operators.eligibility import (
    eligibility_condition,
    eligible_subjects,
    eligible_subjects_by_table,
    with_term_score,
)
from laurel.operators.ranking import attach_ranks, pool_for_rank, pools_from_table, score_ranks, split_awards
from laurel.operators.spellings import fold_spellings, key_column
from laurel.policy import DEFAULT_POLICY, RankingPolicy
from laurel.session import materialize
from laurel.schema import RANKING_COLUMNS, RANKING_INPUT_COLUMNS, RESULT_KEY


def scored_rows(
    grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY, excluded_subjects: DataFrame | None = None
) -> DataFrame:
    """Eligible grade rows, pruned to the columns the ranking reads, with their term score."""
    rows = grades.select(*RANKING_INPUT_COLUMNS)
    if excluded_subjects is None:
        rows = eligible_subjects(rows, policy)
    else:
        rows = eligible_subjects_by_table(rows, excluded_subjects, policy)
    return with_term_score(rows, policy)


def results_from_totals(totals: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per result key: subject_count, denominators, exact and rounded averages, access score, series."""
    return term_results(totals, policy)


def score_table(
    results: DataFrame, policy: RankingPolicy = DEFAULT_POLICY, award_pools: DataFrame | None = None
) -> DataFrame:
    """One row per cohort and distinct average: merit_units, ties, merit_rank, award_units, award_pct."""
    ranks = score_ranks(results, list(policy.cohort), "merit_units")
    if award_pools is None:
        return split_awards(ranks, pool_for_rank(policy.award_pools), policy.award_scale)
    with_pools = split_awards(pools_from_table(ranks, award_pools), F.col("pool_pct"), policy.award_scale)
    return with_pools.drop("pool_pct")


def rank_results(
    results: DataFrame, policy: RankingPolicy = DEFAULT_POLICY, award_pools: DataFrame | None = None
) -> DataFrame:
    """Ranks result rows within their cohort and splits the pools.

    The result rows, pruned to the columns the ranking reports, are written once to the checkpoint folder,
    as both the per-average table (`score_table`) and the join back read them.
    """
    cohort = list(policy.cohort)
    needed = [c for c in RANKING_COLUMNS if c not in ("merit_rank", "award_pct")]
    needed += [c for c in ("merit_units", *cohort) if c not in needed]
    results = materialize(results.select(*needed), "merit-results")
    return attach_ranks(results, score_table(results, policy, award_pools), cohort, "merit_units")


# Largest policy table read into the plan as literals.
MAX_POLICY_ROWS = 10_000


def policy_from_tables(
    excluded_subjects: DataFrame, award_pools: DataFrame, base: RankingPolicy = DEFAULT_POLICY,
    max_rows: int = MAX_POLICY_ROWS,
) -> RankingPolicy | None:
    """The policy with exclusions and pools taken from the policy tables, or None when they do not fit.

    Policy tables are configuration: when each holds at most `max_rows` distinct rows (checked by reading
    at most one row more) and the pools cover ranks 1..k once each, their values become literals of the
    plan, so the exclusions reach the parquet reader like the fixed lists do.
    """
    excluded = excluded_subjects.select("semester", "subject_id").distinct().limit(max_rows + 1).collect()
    pools = award_pools.select("merit_rank", "pool_pct").distinct().limit(max_rows + 1).collect()
    if len(excluded) > max_rows or len(pools) > max_rows:
        return None
    by_rank = {int(r.merit_rank): Decimal(r.pool_pct) for r in pools}
    if len(by_rank) != len(pools) or sorted(by_rank) != list(range(1, len(by_rank) + 1)):
        return None
    lists: dict[int, list[int]] = {sem: [] for sem in base.score_by_semester}
    for r in excluded:
        if r.semester in lists:
            lists[r.semester].append(int(r.subject_id))
    return base.with_options(
        excluded_subjects={sem: tuple(sorted(ids)) for sem, ids in lists.items()},
        award_pools=tuple(by_rank[r] for r in sorted(by_rank)),
    )


def merit_ranking(
    grades: DataFrame,
    policy: RankingPolicy = DEFAULT_POLICY,
    excluded_subjects: DataFrame | None = None,
    award_pools: DataFrame | None = None,
) -> DataFrame:
    """Computes the merit ranking of `grades` (columns as in the grades table; row_id not needed).

    Defaults reproduce the college's rules; see `RankingPolicy` for the variants. When `excluded_subjects`
    and `award_pools` tables are given, they replace the policy's fixed lists: read into the plan when
    small, joined otherwise. Text keys ignore case and trailing spaces and report the smallest spelling. A
    zero denominator fails the job.
    """
    if excluded_subjects is not None and award_pools is not None:
        from_tables = policy_from_tables(excluded_subjects, award_pools, policy)
        if from_tables is not None:
            policy, excluded_subjects, award_pools = from_tables, None, None
    totals = spelling_totals(scored_rows(grades, policy, excluded_subjects))
    return rank_results(results_from_totals(totals, policy), policy, award_pools).select(*RANKING_COLUMNS)


def ranking_from_totals(totals: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The merit ranking from stored spelling totals (see `spelling_totals`), as used by incremental refresh."""
    return rank_results(results_from_totals(totals, policy), policy).select(*RANKING_COLUMNS)


def student_term_averages(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Term averages and access scores without ranking; `lifted` marks scores raised to the access target."""
    results = results_from_totals(spelling_totals(scored_rows(grades, policy)), policy)
    return results.select(
        *RESULT_KEY, "subject_count", "raw_average", "merit_average", "access_score", "lifted"
    )


def mixed_denominator_terms(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Semester-2 results divided by their enrolment's semester-1 hours instead of their own."""
    results = results_from_totals(spelling_totals(scored_rows(grades, policy)), policy)
    return results.filter((F.col("semester") == 2) & F.col("hours_1").isNotNull()).select(
        *RESULT_KEY,
        F.col("hours_2").alias("own_hours"),
        F.col("hours_1").alias("used_hours"),
        "merit_average",
    )


def _ranked_averages(grades: DataFrame, policy: RankingPolicy) -> DataFrame:
    """One row per course, series and distinct average, with its rank, ties and award.

    Series are told apart ignoring case and named by their smallest spelling in the cohort.
    """
    if list(policy.cohort) != ["course_id", "series"]:
        raise ValueError("needs a policy with course and series cohorts")
    results = results_from_totals(spelling_totals(scored_rows(grades, policy)), policy)
    spelling = F.min(class_series(F.rtrim("class_code"))).alias("_spelling")
    ranks = score_ranks(results, policy.cohort, "merit_units", measures=[spelling])
    named = ranks.withColumn("_spelling", F.min("_spelling").over(Window.partitionBy(*policy.cohort)))
    awarded = split_awards(named, pool_for_rank(policy.award_pools), policy.award_scale)
    return awarded.withColumn("merit_average", units_to_double("merit_units", policy.average_scale))


def cohort_tie_groups(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """For each cohort and awarded rank: members, their average, each member's share and the total granted."""
    awarded = _ranked_averages(grades, policy).filter(F.col("merit_rank") <= len(policy.award_pools))
    return awarded.select(
        "course_id",
        F.col("_spelling").alias("series"),
        "merit_rank",
        F.col("ties").alias("members"),
        "merit_average",
        "award_pct",
        units_to_double(F.col("award_units") * F.col("ties"), policy.award_scale).alias("award_total"),
        (F.col("ties") > 1).alias("shared"),
    )


def award_cutoffs_by_cohort(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per course and series: the average that reached each of the first three ranks, and the least of them.

    Only the table of distinct averages is pivoted; no student's row is joined or moved for it.
    """
    reached = {name: F.max(F.when(F.col("merit_rank") == rank, F.col("merit_average"))).alias(name)
               for rank, name in enumerate(("first_average", "second_average", "third_average"), 1)}
    cohorts = _ranked_averages(grades, policy).groupBy("course_id", F.col("_spelling").alias("series")).agg(*reached.values())
    return cohorts.withColumn("cutoff", F.least(*reached))


def eligible_grade_rows(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Grade rows that count toward the merit average, each with the score it contributes."""
    rows = with_term_score(grades.filter(eligibility_condition(policy)), policy)
    return rows.select(
        "row_id", "student_id", "student_name", "year", "semester", "class_code", "course_id",
        "subject_id", "credit_hours", "term_score",
    )


def null_score_rows(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Eligible rows whose term score is missing; they count as zero in the merit average."""
    rows = with_term_score(grades.filter(eligibility_condition(policy)), policy)
    return rows.filter(F.col("term_score").isNull()).select(
        "row_id", "student_id", "course_id", "year", "semester", "subject_id"
    )


def enrolment_denominators(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each enrolment's eligible hours per semester and the denominator its merit average divides by."""
    rows = grades.select("student_id", "course_id", "year", "class_code", "semester", "credit_hours")
    rows = rows.filter(eligibility_condition(policy))
    hours = fold_spellings(
        rows,
        ["student_id", "course_id", "year"],
        ["class_code"],
        {
            "hours_1": (F.sum(F.when(F.col("semester") == 1, F.col("credit_hours"))), "sum"),
            "hours_2": (F.sum(F.when(F.col("semester") == 2, F.col("credit_hours"))), "sum"),
        },
    )
    return hours.select(
        "student_id", "course_id", "year", "class_code", "hours_1", "hours_2",
        F.coalesce("hours_1", "hours_2").alias("denominator"),
    )


def zero_hour_enrolments(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Enrolments whose denominator is zero; the ranking fails on these, so they are found beforehand."""
    return enrolment_denominators(grades, policy).filter(F.col("denominator") == 0).drop("denominator")


def subject_contributions(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """What each eligible row adds to its merit average: credit_hours x score / enrolment denominator.

    The denominator is joined from the (much smaller) per-enrolment table on the folded class code, so a
    very large enrolment is split by the skew handling of the join instead of landing in one window task.
    """
    rows = with_term_score(grades.filter(eligibility_condition(policy)), policy).withColumn(
        key_column("class_code"), text_key("class_code")
    )
    denominators = enrolment_denominators(grades, policy).select(
        F.col("student_id").alias("d_student_id"), F.col("course_id").alias("d_course_id"),
        F.col("year").alias("d_year"), text_key("class_code").alias("d_class_key"),
        "hours_1", "denominator",
    )
    joined = rows.join(
        denominators,
        (rows.student_id == denominators.d_student_id) & (rows.course_id == denominators.d_course_id)
        & (rows.year == denominators.d_year) & (rows[key_column("class_code")] == denominators.d_class_key),
        "inner",
    )
    contribution = (F.col("credit_hours") * exact_score("term_score")) / F.col("denominator")
    return joined.select(
        "row_id", "student_id", "course_id", "year", "semester", "class_code",
        contribution.cast("double").alias("contribution"),
        ((F.col("semester") == 1) | F.col("hours_1").isNull()).alias("own_semester_hours"),
    )


def unranked_students(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Student terms present in grades that get no ranking row because none of their rows is eligible."""
    rows = grades.select(*RANKING_INPUT_COLUMNS).withColumn(
        "eligible", F.when(eligibility_condition(policy), 1).otherwise(0)
    )
    keys = fold_spellings(
        rows,
        ["student_id", "year", "semester", "course_id"],
        ["student_name", "class_code"],
        {"rows": (F.count(F.lit(1)), "sum"), "eligible_rows": (F.sum("eligible"), "sum")},
    )
    scored = F.col("semester").isin(sorted(policy.score_by_semester))
    return keys.filter(F.col("eligible_rows") == 0).select(
        *RESULT_KEY, "rows",
        F.when(scored, F.lit("excluded_subject")).otherwise(F.lit("semester")).alias("reason"),
    )


def award_budget_by_term(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Scholarship percentage a fresh ranking grants per course and term, before it is published.

    Cohorts mix terms, so a term's budget is the sum of the shares its own rows receive. One row per
    course, year and semester with at least one award: awarded_rows, students (distinct) and award_total.
    """
    awarded = merit_ranking(grades, policy).filter(F.col("award_pct").isNotNull())
    return awarded.groupBy("course_id", "year", "semester").agg(
        F.count(F.lit(1)).alias("awarded_rows"),
        F.count_distinct("student_id").alias("students"),
        F.sum(F.col("award_pct").cast("decimal(20,2)")).cast("double").alias("award_total"),
    )


def grade_history_by_student(grades: DataFrame, student_id: int, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every grade row of one student with its term score, whether it counted, and what it added.

    For appeals of a ranking: contribution is credit_hours x score / the enrolment's denominator for rows
    that counted, null otherwise. Both the rows and the denominators are filtered to the student before
    anything moves, so the lookup reads and shuffles only that student's data.
    """
    own = grades.filter(F.col("student_id") == F.lit(student_id))
    counted = eligibility_condition(policy)
    rows = with_term_score(own, policy).withColumn("counted", F.coalesce(counted, F.lit(False)))
    contributions = subject_contributions(own, policy).select("row_id", "contribution")
    return rows.join(contributions, "row_id", "left").select(
        "row_id", "student_id", "student_name", "year", "semester", "class_code", "course_id", "subject_id",
        "credit_hours", "term_score", "counted", "contribution",
    )
