"""Column functions against plain Python arithmetic on generated values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from laurel.functions.columns import access_score, class_series, round_ratio_half_up, text_key

numerators = st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=6, allow_nan=False)
denominators = st.integers(min_value=1, max_value=10**7) | st.integers(min_value=-10**7, max_value=-1)


def half_up(n: Decimal, d: int, places: int) -> float:
    quotient = n / Decimal(d)
    sign = -1 if quotient < 0 else 1
    return sign * float(abs(quotient).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(numerators, denominators), min_size=200, max_size=200))
def test_exact_half_up_rounding_matches_decimal_arithmetic(spark, pairs):
    pairs += [(Decimal("77.4505"), 1), (Decimal("-2.5"), 1), (Decimal("1.0005"), 1), (Decimal("7.745"), 1)]
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(38,6), d long")
    got = [r.r for r in df.select(round_ratio_half_up("n", "d", 3).alias("r")).collect()]
    assert got == [half_up(n, d, 3) for n, d in pairs]


def test_access_score_is_lifted_inside_the_band_only(spark):
    # (weighted sum, denominator, expected score): the score is weighted / (10 x denominator).
    cases = [(Decimal("77.449"), 1, 7.74), (Decimal("77.45"), 1, 8.0), (Decimal("79.9"), 1, 8.0),
             (Decimal("80"), 1, 8.0), (Decimal("80.05"), 1, 8.01), (Decimal("154.899"), 2, 7.74),
             (Decimal("-77.45"), 1, -7.75), (None, 1, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n decimal(38,6), d long")
    got = [r.a for r in df.select(access_score("n", "d").alias("a")).collect()]
    assert got == [e for _, _, e in cases]


def test_text_key_and_series(spark):
    df = spark.createDataFrame([("1a ",), (" 1A",), ("",), ("Ção  ",)], "c string")
    rows = df.select(text_key("c").alias("k"), class_series("c").alias("s")).collect()
    assert [(r.k, r.s) for r in rows] == [("1A", "1"), (" 1A", " "), ("", ""), ("ÇÃO", "Ç")]
