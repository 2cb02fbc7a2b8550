"""Differences between rankings: a fresh and the published one, those of two rules, or those as of each term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.columns import text_key
from laurel.operators.averages import spelling_totals, term_results
from laurel.operators.ranking import attach_ranks, pool_for_rank, split_awards
from laurel.plans.merit import scored_rows
from laurel.policy import DEFAULT_POLICY, RankingPolicy
from laurel.schema import RESULT_KEY
from laurel.session import materialize

_NUMBER_KEYS = ["student_id", "year", "semester", "course_id"]
_COMPARED = {"rank": "merit_rank", "award": "award_pct", "average": "merit_average", "access": "access_score"}


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("name_key", text_key("student_name")).withColumn("class_key", text_key("class_code"))


def ranking_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Result keys added, removed or changed between the `old` (published) and `new` rankings.

    `new` has one row per result key, as `merit_ranking` returns it.

    Keys match ignoring case and trailing spaces in names and class codes. Where several old rows share a
    key, the one with the smallest row_id stands for it. A key is changed when rank, award, average or access
    score differ (two nulls are equal); unchanged keys are left out. Text is reported as the smallest spelling
    found on either side.
    """
    keys = [*_NUMBER_KEYS, "name_key", "class_key"]
    values = list(_COMPARED.values())
    first_old = F.min(F.struct("row_id", *values))
    old_side = _keyed(old).groupBy(*keys).agg(
        F.min("student_name").alias("old_name"), F.min("class_code").alias("old_class"), first_old.alias("o")
    )
    # A computed ranking has one row per result key already, so its side needs no grouping.
    new_side = _keyed(new).select(
        *keys, F.col("student_name").alias("new_name"), F.col("class_code").alias("new_class"),
        F.struct(*values).alias("n"),
    )
    joined = old_side.join(new_side, on=keys, how="full_outer")
    differs = None
    for value in values:
        term = ~F.col(f"o.{value}").eqNullSafe(F.col(f"n.{value}"))
        differs = term if differs is None else differs | term
    status = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    out = joined.withColumn("status", status).filter(F.col("status").isNotNull())
    return out.select(
        "student_id",
        F.least("old_name", "new_name").alias("student_name"),
        "year", "semester",
        F.least("old_class", "new_class").alias("class_code"),
        "course_id", "status",
        F.col("o.merit_rank").alias("old_rank"), F.col("n.merit_rank").alias("new_rank"),
        F.col("o.award_pct").alias("old_award"), F.col("n.award_pct").alias("new_award"),
        F.col("o.merit_average").alias("old_average"), F.col("n.merit_average").alias("new_average"),
    ).select(*RESULT_KEY, "status", "old_rank", "new_rank", "old_award", "new_award", "old_average", "new_average")


def access_changes(new: DataFrame, old: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Students who have platform access in just one of two rankings, and their best access score in each.

    A student has access by any row that reaches `threshold`. Null and NaN scores are ignored, and a student missing
    from a ranking has none.
    """
    best = lambda df, name: df.groupBy("student_id").agg(F.max(F.when(~F.isnan("access_score"), F.col("access_score"))).alias(name))
    both = best(old, "old_score").join(best(new, "new_score"), "student_id", "full_outer")
    had, has = (F.coalesce(F.col(c) >= threshold, F.lit(False)) for c in ("old_score", "new_score"))
    return both.filter(had != has).select("student_id", F.when(has, "grant").otherwise("withdraw").alias("change"), "old_score", "new_score")


def award_changes(present: DataFrame, own: DataFrame) -> DataFrame:
    """Results whose scholarship differs between two rankings of the same grades, with both averages, ranks and awards."""
    columns = {"average": "merit_average", "rank": "merit_rank", "award": "award_pct"}
    sides = [df.select(*RESULT_KEY, *[F.col(c).alias(f"{side}_{name}") for name, c in columns.items()])
             for side, df in (("present", present), ("own", own))]
    change = F.when(F.col("present_award").isNull(), "gain").when(F.col("own_award").isNull(), "lose").otherwise("differ")
    changed = sides[0].join(sides[1], RESULT_KEY).filter(~F.col("present_award").eqNullSafe(F.col("own_award")))
    return changed.select(*RESULT_KEY, change.alias("change"), *[f"{side}_{name}" for name in columns for side in ("present", "own")])


def awards_lost_to_later_terms(grades: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Results that have an award in the ranking as of their own term, but none once later terms compete as well.

    Later terms bring new averages into a cohort and change none, so a result's rank as of a term is one more than the
    number of greater averages that have come up by then. Only averages that are among the awarded ones of their own
    term matter for that. They are few, and no term is ranked anew.
    """
    awarded, cohort, term = len(policy.award_pools), list(policy.cohort), ["year", "semester"]
    results = term_results(spelling_totals(scored_rows(grades, policy)), policy)
    extra = [c for c in ("merit_units", *cohort) if c not in RESULT_KEY]
    results = materialize(results.select(*RESULT_KEY, *extra), "merit-results")
    keys = list(dict.fromkeys([*cohort, *term]))
    # A missing average ranks below all others.
    averages = results.groupBy(*keys, "merit_units").agg(F.count("*").alias("_rows")).withColumn(
        "_value", F.coalesce("merit_units", F.lit(-(2**63)))
    )
    in_cohort, of_value = Window.partitionBy(*cohort), Window.partitionBy(*cohort, "_value")
    placed = averages.withColumns({
        "final_rank": F.dense_rank().over(in_cohort.orderBy(F.desc("_value"))),
        "ties": F.sum("_rows").over(of_value.orderBy(*term)),
        "_place": F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_value"))),
    })
    best = placed.filter(F.col("_place") <= awarded).withColumn("_first", F.min(F.struct(*term)).over(of_value))
    best = best.withColumn("_known", F.collect_set(F.struct("_first", "_value")).over(in_cohort))
    greater = F.filter("_known", lambda known: known["_value"] > F.col("_value"))
    best = best.withColumn("_greater", F.sort_array(F.transform(greater, lambda known: known["_first"])))
    by_then = F.filter("_greater", lambda first: first <= F.struct(*term))
    ranked = best.withColumns({"own_rank": F.size(by_then) + 1, "_lost": F.get("_greater", F.lit(awarded - 1))})
    lost = ranked.filter((F.col("own_rank") <= awarded) & F.col("_lost").isNotNull())
    lost = split_awards(lost, pool_for_rank(policy.award_pools, "own_rank"), policy.award_scale).select(
        *keys, "merit_units", "own_rank", F.col("award_pct").alias("own_award"),
        F.col("_lost.year").alias("lost_year"), F.col("_lost.semester").alias("lost_semester"), "final_rank",
    )
    return attach_ranks(results, lost, keys, "merit_units").select(
        *RESULT_KEY, "own_rank", "own_award", "lost_year", "lost_semester", "final_rank"
    )
