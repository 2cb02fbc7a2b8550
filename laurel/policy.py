"""The rules of the merit ranking, gathered in one immutable value.

The defaults are the college's rules; every option exists so that a variant can be run without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

# Subjects that never count toward the merit average, per semester.
DEFAULT_EXCLUDED_SUBJECTS: dict[int, tuple[int, ...]] = {
    1: (441, 448, 2627, 3528),
    2: (441, 448),
}

# Scholarship pool, in percent, for merit ranks 1, 2 and 3.
DEFAULT_AWARD_POOLS: tuple[Decimal, ...] = (Decimal("70"), Decimal("50"), Decimal("30"))

# Score column that counts in each semester.
DEFAULT_SCORE_BY_SEMESTER: dict[int, str] = {1: "average_1", 2: "final_average"}

FIRST_AVAILABLE = "first_available"
OWN_SEMESTER = "own_semester"

COURSE_SERIES = ("course_id", "series")
COURSE_SERIES_TERM = ("course_id", "series", "year", "semester")


@dataclass(frozen=True)
class RankingPolicy:
    """Rules of one merit ranking run.

    excluded_subjects: semester -> subject ids that do not count; rows of other semesters never count.
    score_by_semester: semester -> the grades column holding that semester's score.
    denominator: FIRST_AVAILABLE divides every row of an enrolment by its semester-1 eligible hours when
        there are any, else by its semester-2 hours; OWN_SEMESTER divides by the row's own semester hours.
    cohort: columns of one ranking cohort; `series` is the first character of the class code.
    award_pools: pool for rank 1, 2, ... in percent, split equally among the rows sharing a rank.
    access_floor, access_target: access scores in [floor, target) are lifted to target.
    average_scale, access_scale, award_scale: decimal places kept when rounding half up.
    """

    excluded_subjects: dict[int, tuple[int, ...]] = field(default_factory=lambda: dict(DEFAULT_EXCLUDED_SUBJECTS))
    score_by_semester: dict[int, str] = field(default_factory=lambda: dict(DEFAULT_SCORE_BY_SEMESTER))
    denominator: str = FIRST_AVAILABLE
    cohort: tuple[str, ...] = COURSE_SERIES
    award_pools: tuple[Decimal, ...] = DEFAULT_AWARD_POOLS
    access_floor: Decimal = Decimal("7.75")
    access_target: Decimal = Decimal("8")
    average_scale: int = 3
    access_scale: int = 2
    award_scale: int = 2

    def __post_init__(self) -> None:
        if self.denominator not in (FIRST_AVAILABLE, OWN_SEMESTER):
            raise ValueError(f"unknown denominator mode: {self.denominator!r}")
        if set(self.excluded_subjects) - set(self.score_by_semester):
            raise ValueError("excluded_subjects names a semester that has no score column")

    def with_options(self, **changes: object) -> "RankingPolicy":
        return replace(self, **changes)


DEFAULT_POLICY = RankingPolicy()
OWN_SEMESTER_POLICY = RankingPolicy(denominator=OWN_SEMESTER)
TERM_COHORT_POLICY = RankingPolicy(cohort=COURSE_SERIES_TERM)
