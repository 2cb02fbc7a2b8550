"""Column expressions shared by the ranking, the reports and the loader.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are summed exactly as decimals with this many places (sheet scores carry at most four).
SCORE_DECIMAL = "decimal(20,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Comparison key of a text value that ignores case and trailing spaces.

    Leading spaces, inner spaces and accents still count, as in a case-insensitive database collation.
    """
    return F.upper(F.rtrim(col(c)))


def class_series(class_code: str | Column) -> Column:
    """Series (year of study) of a class: the first character of its code; '' for an empty code."""
    return F.substring(col(class_code), 1, 1)


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def term_score(score_by_semester: dict[int, str], semester: str | Column = "semester") -> Column:
    """The score that counts for a row: one column per semester, null for any other semester."""
    expr = None
    for sem, column in sorted(score_by_semester.items()):
        cond = col(semester) == F.lit(sem)
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr.otherwise(F.lit(None).cast("double"))


def exact_score(c: str | Column) -> Column:
    """A stored double score as an exact decimal (its shortest decimal spelling)."""
    return col(c).cast(SCORE_DECIMAL)


def round_ratio_units(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to `scale` places, as a count of 10**-scale units.

    Both sides must be exact (integers or decimals). The quotient is never formed: the rounding is done with
    an exact integer division, so no intermediate rounding can move a value across a half-way point, however
    large the denominator. Null in, null out; a zero denominator is the caller's to reject.
    """
    n = col(numerator).cast("decimal(38,6)")
    d = col(denominator).cast("decimal(38,6)")
    unit = F.lit(Decimal(10) ** scale)
    # |n| / |d| rounded half up == floor((2 * |n| * 10**scale + |d|) / (2 * |d|))
    top = F.abs(n) * unit * F.lit(Decimal(2)) + F.abs(d)
    bottom = F.abs(d) * F.lit(Decimal(2))
    floor_div = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return sign * floor_div


def units_to_double(units: str | Column, scale: int) -> Column:
    """A count of 10**-scale units as the double nearest to its decimal value."""
    return col(units).cast("double") / F.lit(float(10**scale))


def round_ratio_half_up(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to `scale` places, as a double."""
    return units_to_double(round_ratio_units(numerator, denominator, scale), scale)


def lift_units(units: str | Column, floor: Decimal, target: Decimal, scale: int) -> Column:
    """Lifts values in [floor, target) to target; all three in 10**-scale units."""
    lo = int(floor * 10**scale)
    hi = int(target * 10**scale)
    u = col(units)
    return F.when((u >= lo) & (u < hi), F.lit(hi).cast("long")).otherwise(u)


def access_score(weighted: str | Column, denominator: str | Column, floor: Decimal = Decimal("7.75"),
                 target: Decimal = Decimal("8"), scale: int = 2) -> Column:
    """The 0-10 access score: the unrounded average / 10 rounded half up, lifted from [floor, target)."""
    units = round_ratio_units(weighted, col(denominator) * F.lit(10), scale)
    return units_to_double(lift_units(units, floor, target, scale), scale)


def fail_if(condition: Column, message: Column) -> Column:
    """A true literal that raises `message` for rows meeting `condition`; use it as a filter to assert."""
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


# A cell holds a plain decimal: optional sign, digits, at most one point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A plain decimal with no fractional value: 40, 40.0, -3.
WHOLE_DECIMAL = r"^[+-]?([0-9]+\.?0*|\.0+)\z"
# Largest magnitude an integer column holds.
INT_LIMIT = 2**31 - 1


def is_blank_cell(c: str | Column) -> Column:
    """A sheet cell that loads as the column default: empty, or the text NaN."""
    return col(c).isNull() | (col(c) == F.lit("NaN"))


def _readable(c: Column, whole: bool) -> Column:
    """The cell is a plain decimal (whole and within INT range for integer columns). Null for null cells."""
    if whole:
        return c.rlike(WHOLE_DECIMAL) & (F.abs(c.try_cast("decimal(12,1)")) <= F.lit(INT_LIMIT))
    return c.rlike(PLAIN_DECIMAL)


def is_bad_number(c: str | Column, whole: bool) -> Column:
    """A numeric sheet cell that cannot be read: not blank, not NaN, and not a plain (whole) decimal.

    Whole numbers that do not fit an INT column are also unreadable.
    """
    c = col(c)
    return c.isNotNull() & (c != F.lit("NaN")) & ~F.coalesce(_readable(c, whole), F.lit(False))


def read_number(c: str | Column, whole: bool) -> Column:
    """The value of a readable numeric cell; blank, NaN and unreadable cells give null."""
    c = col(c)
    if whole:
        return F.when(_readable(c, True), c.try_cast("decimal(12,1)").cast("int"))
    return F.when(_readable(c, False), c.try_cast("double"))
