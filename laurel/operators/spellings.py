"""Grouping on text keys that ignore case and trailing spaces.

The stored text keeps every spelling users typed (`'1A'`, `'1a '`). Groups are formed on the folded key and
report the smallest exact spelling, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.columns import text_key

_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def key_column(name: str) -> str:
    """Name of the folded key column of a text column."""
    return f"{name}__key"


def fold_spellings(
    df: DataFrame,
    keys: Sequence[str],
    text_columns: Sequence[str],
    measures: Mapping[str, tuple[Column, str]],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregates `df` per `keys` plus `text_columns` compared by `text_key`.

    measures: output name -> (aggregate over the input rows, how partial results combine: sum, min or max).

    Rows are first aggregated per exact spelling, a hash aggregation with a map-side combine that shrinks the
    data before it moves; only those partial rows are then folded per key, where taking the smallest spelling
    needs an ordered aggregate. `cluster_by` (key or text column names) hash-partitions the partial rows once
    so that a later window or aggregate on those columns needs no further exchange.

    The result has `keys`, each text column (its smallest spelling), its folded key `<name>__key`, and the
    measures.
    """
    if measures:
        partial = df.groupBy(*keys, *text_columns).agg(*[agg.alias(n) for n, (agg, _) in measures.items()])
    else:
        partial = df.select(*keys, *text_columns).distinct()
    return fold_partials(partial, keys, text_columns, {name: how for name, (_, how) in measures.items()}, cluster_by)


def fold_partials(
    partial: DataFrame,
    keys: Sequence[str],
    text_columns: Sequence[str],
    combine: Mapping[str, str],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Second step of `fold_spellings`: folds rows already aggregated per exact spelling.

    combine: measure column -> sum, min or max. Other columns of `partial` are dropped.
    """
    partial = partial.select(
        *keys, *text_columns, *combine, *[text_key(t).alias(key_column(t)) for t in text_columns]
    )
    if cluster_by:
        partial = partial.repartition(*[key_column(c) if c in text_columns else c for c in cluster_by])
    return partial.groupBy(*keys, *[key_column(t) for t in text_columns]).agg(
        *[F.min(t).alias(t) for t in text_columns],
        *[_COMBINE[how](name).alias(name) for name, how in combine.items()],
    )
