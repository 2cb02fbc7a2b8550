"""Dense ranks within cohorts and scholarships split among ties.

A cohort can be very large (one course may hold a third of all students), so no step sorts a whole cohort's
rows in one task. Ranks are computed over the distinct scores of each cohort, a set bounded by the score
range rather than by the number of students, and joined back on (cohort, score). That join is planned as a
shuffle join with skew handling and becomes a broadcast join at run time when the score table is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.columns import round_ratio_units, units_to_double
from laurel.operators.joins import bounded_broadcast


def score_ranks(
    df: DataFrame, cohort: Sequence[str], score: str, rank: str = "merit_rank", ties: str = "ties",
    measures: Sequence[Column] = (),
) -> DataFrame:
    """One row per (cohort, distinct score): its dense rank (descending, nulls last), its row count and any further
    aggregates of its rows.

    The count is the number of rows sharing that rank, as the rank and the score determine each other.
    """
    values = df.groupBy(*cohort, score).agg(F.count(F.lit(1)).alias(ties), *measures)
    order = Window.partitionBy(*cohort).orderBy(F.col(score).desc_nulls_last())
    return values.withColumn(rank, F.dense_rank().over(order))


def attach_ranks(df: DataFrame, ranks: DataFrame, cohort: Sequence[str], score: str) -> DataFrame:
    """Joins per-score rank rows back onto `df`, matching null scores to each other.

    Null-safe equality on every key keeps the optimizer from adding not-null filters to one side only, so
    both sides stay the same plan up to their common exchange, which then runs once and is reused.
    """
    right = ranks.select(*[F.col(c).alias(f"{c}__r") for c in ranks.columns])
    cond = [df[c].eqNullSafe(right[f"{c}__r"]) for c in (*cohort, score)]
    extra = [c for c in ranks.columns if c not in (*cohort, score)]
    return df.join(right, cond, "inner").select(*df.columns, *[F.col(f"{c}__r").alias(c) for c in extra])


def pool_for_rank(pools: Sequence[Decimal], rank: str | Column = "merit_rank") -> Column:
    """The scholarship pool of a rank, as an exact decimal; null for ranks without a pool."""
    r = F.col(rank) if isinstance(rank, str) else rank
    expr = None
    for i, pool in enumerate(pools, start=1):
        value = F.lit(Decimal(pool)).cast("decimal(12,4)")
        expr = F.when(r == i, value) if expr is None else expr.when(r == i, value)
    return expr if expr is not None else F.lit(None).cast("decimal(12,4)")


def split_awards(ranks: DataFrame, pool: Column, scale: int = 2, ties: str = "ties") -> DataFrame:
    """Adds award_units / award_pct: the rank's pool divided equally among its rows, rounded half up.

    A tie does not use up the lower pools, and shares are not adjusted to add up to the pool.
    """
    units = round_ratio_units(pool, F.col(ties), scale)
    return ranks.withColumn("award_units", units).withColumn("award_pct", units_to_double("award_units", scale))


def pools_from_table(ranks: DataFrame, award_pools: DataFrame) -> DataFrame:
    """Attaches `pool_pct` from a policy table of (merit_rank, pool_pct); repeated rows count once."""
    pools = award_pools.select(
        F.col("merit_rank").cast("int").alias("merit_rank"), F.col("pool_pct").cast("decimal(12,4)").alias("pool_pct")
    ).distinct()
    return ranks.join(bounded_broadcast(pools), on="merit_rank", how="left")
