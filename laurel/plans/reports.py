"""Reports over the published ranking.

They read the stored ranking as it is and recompute nothing: listings for the scholarship committee, counts
for the learning platform, per-cohort summaries, and a check that a stored ranking obeys the ranking rules.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.columns import class_series, text_key
from laurel.operators.ranking import attach_ranks, pool_for_rank
from laurel.policy import DEFAULT_POLICY, RankingPolicy
from laurel.functions.columns import round_ratio_units, units_to_double

REPORT_COLUMNS = ["course_id", "class_code", "merit_average", "merit_rank", "award_pct", "access_score"]

# Access score from which the learning platform is granted.
ACCESS_THRESHOLD = 8


def ranking_report(ranking: DataFrame) -> DataFrame:
    """Every stored row, without student identity, ordered by course and then series (not by rank).

    The row id comes last, so that the rows of one course and series spread over many sort tasks.
    """
    return ranking.orderBy(F.col("course_id").asc(), class_series("class_code").asc(), F.col("row_id")).select(*REPORT_COLUMNS)


def course_ranking_report(ranking: DataFrame, course_id: int = 189) -> DataFrame:
    """The listing of one course, ordered by series; shows scholarships shared by tied students."""
    rows = ranking.filter(F.col("course_id") == F.lit(course_id))
    return rows.orderBy(class_series("class_code").asc(), F.col("row_id")).select(*REPORT_COLUMNS)


def award_count(ranking: DataFrame) -> DataFrame:
    """Number of scholarships granted: rows with an award."""
    return ranking.agg(F.count("award_pct").alias("award_count"))


def access_pass_count(ranking: DataFrame, threshold: float = ACCESS_THRESHOLD) -> DataFrame:
    """Rows whose access score grants the learning platform (at least the threshold)."""
    return ranking.agg(F.count_if(F.col("access_score") >= threshold).alias("passes"))


def access_fail_count(ranking: DataFrame, threshold: float = ACCESS_THRESHOLD) -> DataFrame:
    """Rows whose access score is below the threshold; rows without a score are in neither count."""
    return ranking.agg(F.count_if(F.col("access_score") < threshold).alias("failures"))


def access_counts(ranking: DataFrame, threshold: float = ACCESS_THRESHOLD) -> DataFrame:
    """Passes and failures in one pass; rows without an access score are in neither."""
    return ranking.agg(
        F.count_if(F.col("access_score") >= threshold).alias("passes"),
        F.count_if(F.col("access_score") < threshold).alias("failures"),
    )


def scholarship_list(ranking: DataFrame) -> DataFrame:
    """Who receives a scholarship and how much, ordered by course, series, rank and student."""
    rows = ranking.filter(F.col("award_pct").isNotNull()).withColumn("series", class_series("class_code"))
    return rows.orderBy("course_id", "series", "merit_rank", "student_id").select(
        "row_id", "course_id", "series", "class_code", "student_id", "student_name", "year", "semester",
        "merit_rank", "award_pct",
    )


def _exact_sum(c: str) -> F.Column:
    """Sum of stored two-place percentages without binary rounding drift."""
    return F.sum(F.col(c).cast("decimal(20,6)")).cast("double")


def award_totals_by_cohort(ranking: DataFrame) -> DataFrame:
    """Per course and series: awarded rows, total percentage granted, and how many awarded ranks are shared."""
    awarded = ranking.filter(F.col("award_pct").isNotNull()).withColumn("series", class_series("class_code"))
    per_rank = awarded.groupBy("course_id", "series", "merit_rank").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("award_pct").cast("decimal(20,6)")).alias("total")
    )
    return per_rank.groupBy("course_id", "series").agg(
        F.sum("rows").alias("awarded_rows"),
        F.sum("total").cast("double").alias("award_total"),
        F.count_if(F.col("rows") >= 2).alias("shared_ranks"),
    )


def course_access_summary(ranking: DataFrame, threshold: float = ACCESS_THRESHOLD) -> DataFrame:
    """Per course: ranked rows, passes, failures, rows without a score, and the pass rate."""
    summary = ranking.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("ranked_rows"),
        F.count_if(F.col("access_score") >= threshold).alias("passes"),
        F.count_if(F.col("access_score") < threshold).alias("failures"),
        F.count_if(F.col("access_score").isNull()).alias("no_score"),
    )
    assessed = F.col("passes") + F.col("failures")
    return summary.withColumn(
        "pass_rate", F.when(assessed > 0, F.col("passes").cast("double") / assessed.cast("double"))
    )


def multi_award_students(ranking: DataFrame) -> DataFrame:
    """Students holding scholarships on two or more rows, across terms, names or courses."""
    awarded = ranking.filter(F.col("award_pct").isNotNull())
    return awarded.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("awards"),
        _exact_sum("award_pct").alias("award_total"),
        F.count_distinct("course_id").alias("courses"),
    ).filter(F.col("awards") >= 2)


def cohort_sizes(ranking: DataFrame) -> DataFrame:
    """Per course and series: rows, distinct students, distinct classes (ignoring case) and deepest rank."""
    rows = ranking.withColumn("series", class_series("class_code")).withColumn("class_key", text_key("class_code"))
    return rows.groupBy("course_id", "series").agg(
        F.count(F.lit(1)).alias("ranked_rows"),
        F.count_distinct("student_id").alias("students"),
        F.count_distinct("class_key").alias("classes"),
        F.max("merit_rank").alias("top_rank"),
    )


def student_rank_history(ranking: DataFrame) -> DataFrame:
    """Per student, every ranking row in term order, and the number of awards held."""
    entry = F.struct(
        F.col("year"), F.col("semester"), F.col("course_id"), F.col("class_code"), F.col("merit_rank"),
        F.col("award_pct"),
    )
    return ranking.groupBy("student_id").agg(
        F.sort_array(F.collect_list(entry)).alias("history"),
        F.count("award_pct").alias("awards"),
    )


def approx_average_quantiles_by_cohort(ranking: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of merit averages per course and series, each within n / accuracy ranks of the exact one."""
    rows = ranking.filter(F.col("merit_average").isNotNull()).withColumn("series", class_series("class_code"))
    q = F.percentile_approx("merit_average", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("course_id", "series").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "course_id", "series", "rows",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def ranking_integrity_check(ranking: DataFrame, policy: RankingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Stored rows that break a ranking rule: rank_ok, award_ok and access_ok say which.

    rank_ok: the stored rank equals the dense rank of the stored average in its cohort. award_ok: the award
    equals the rank's pool split among the cohort rows holding that stored rank. access_ok: the access score
    is not left inside the lifted band. Ranks and tie counts come from one small table of the distinct averages and ranks
    of each cohort, joined back once, so no task sorts a whole cohort.
    """
    cohort = ["course_id", "series"]
    rows = ranking.withColumn("series", class_series("class_code"))
    groups = rows.groupBy(*cohort, "merit_rank", "merit_average").agg(F.count(F.lit(1)).alias("rows"))
    ranked = groups.select(
        *cohort, "merit_rank", "merit_average",
        F.dense_rank().over(Window.partitionBy(*cohort).orderBy(F.desc_nulls_last("merit_average"))).alias("expected_rank"),
        F.sum("rows").over(Window.partitionBy(*cohort, "merit_rank")).alias("holders"),
    )
    rows = attach_ranks(rows, ranked, [*cohort, "merit_rank"], "merit_average")
    pool = pool_for_rank(policy.award_pools)
    expected_award = units_to_double(round_ratio_units(pool, F.col("holders"), policy.award_scale), policy.award_scale)
    floor, target = float(policy.access_floor), float(policy.access_target)
    checked = rows.select(
        "row_id",
        F.col("merit_rank").eqNullSafe(F.col("expected_rank")).alias("rank_ok"),
        F.col("award_pct").eqNullSafe(expected_award).alias("award_ok"),
        (F.col("access_score").isNull() | ~((F.col("access_score") >= floor) & (F.col("access_score") < target)))
        .alias("access_ok"),
    )
    return checked.filter(~(F.col("rank_ok") & F.col("award_ok") & F.col("access_ok")))



def enrolment_rank_trend(ranking: DataFrame) -> DataFrame:
    """Per student, course and term: the best rank held and its average, and the change since the student's
    previous ranked term in that course (positive when the rank improved).

    Rows are first reduced to one per student, course and term, so the window that orders a student's terms
    spans at most two rows per calendar year, however many rows one student id holds. Among a term's rows
    the best is the smallest rank (unranked last), then the highest average.
    """
    no_rank = F.lit(2**31 - 1)
    preference = F.struct(
        F.coalesce(F.col("merit_rank"), no_rank).alias("rank"),
        F.coalesce(-F.col("merit_average"), F.lit(float("inf"))).alias("neg_average"),
    )
    per_term = ranking.groupBy("student_id", "course_id", "year", "semester").agg(F.min(preference).alias("best"))
    terms = Window.partitionBy("student_id", "course_id").orderBy("year", "semester")
    best_rank = F.when(F.col("best.rank") != no_rank, F.col("best.rank"))
    best_average = F.when(F.col("best.neg_average") != F.lit(float("inf")), -F.col("best.neg_average"))
    trend = per_term.select(
        "student_id", "course_id", "year", "semester",
        best_rank.alias("best_rank"), best_average.alias("best_average"),
    )
    previous = F.lag("best_rank").over(terms)
    return trend.select("*", previous.alias("previous_rank"), (previous - F.col("best_rank")).alias("rank_change"))
