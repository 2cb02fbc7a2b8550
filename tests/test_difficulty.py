"""Strictness of subjects, compared with a direct solution of the whole problem (students and marks are made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import data_dir
from fixtures import grade_rows
from laurel import jobs
from laurel.plans.difficulty import subject_difficulty
from laurel.plans.merit import scored_rows
from laurel.sources.tables import read_table


def solved(results: list[tuple[int, int, float]]) -> dict[int, tuple[int, float, float]]:
    """Per subject: results, plain and fair average, from the equations of all students and subjects at once."""
    students, subjects = sorted({r[0] for r in results}), sorted({r[1] for r in results})
    design = np.zeros((len(results), 1 + len(students) + len(subjects)))
    design[:, 0] = 1
    for row, (student, subject, _) in enumerate(results):
        design[row, 1 + students.index(student)] = design[row, 1 + len(students) + subjects.index(subject)] = 1
    scores = np.array([r[2] for r in results])
    penalty = np.diag([0.0] + [1.0] * (len(students) + len(subjects)))
    parts = np.linalg.solve(design.T @ design + penalty, design.T @ scores)
    return {
        subject: (sum(r[1] == subject for r in results), float(np.mean([r[2] for r in results if r[1] == subject])),
                  float(parts[0] + parts[1 + len(students) + at]))
        for at, subject in enumerate(subjects)
    }


def check(result, expected: dict[int, tuple[int, float, float]]) -> None:
    got = {r.subject_id: (r.results, r.plain_average, r.fair_average) for r in result.collect()}
    assert got.keys() == expected.keys()
    for subject, (results, plain, fair) in expected.items():
        assert got[subject][0] == results
        assert got[subject][1:] == (pytest.approx(plain, rel=1e-9), pytest.approx(fair, rel=1e-4))


def row(student: int, subject: int, score: float | None, semester: int = 1) -> dict:
    return {"student_id": student, "subject_id": subject, "semester": semester,
            "average_1": score if semester == 1 else 1.0, "final_average": score if semester == 2 else 1.0}


def test_matches_the_direct_solution(spark):
    rng = random.Random(5)
    strength = {s: rng.gauss(0, 15) for s in range(1, 41)}
    results = [(s, j, 60 + strength[s] - 3 * (j - 10) + rng.gauss(0, 5)) for s in strength for j in range(10, 18)
               if rng.random() < (0.9 if (strength[s] > 0) == (j > 13) else 0.1)]
    results += [(1, 10, float(v)) for v in range(300)]  # one student has most rows
    results += [(s, j, 20.0 + s % 7) for s in range(100, 110) for j in (50, 51)]  # shares no student with the others
    results += [(200, 60, -4.0)]
    rows = [row(*r, semester=1 + n % 2) for n, r in enumerate(results)]
    unused = [row(0, 10, 5.0), row(3, 0, 5.0), row(3, 10, None), row(3, 10, float("nan")), row(3, 10, float("inf")),
              row(3, 441, 5.0), row(3, 10, 5.0, semester=3), row(999, 998, None)]
    check(subject_difficulty(grade_rows(spark, rows + unused)), solved(results))


def test_same_score_everywhere_and_no_rows(spark):
    rows = [row(s, j, 0.0) for s in (1, 2) for j in (7, 8)]
    assert {(r.subject_id, r.fair_average) for r in subject_difficulty(grade_rows(spark, rows)).collect()} == {(7, 0.0), (8, 0.0)}
    none = subject_difficulty(grade_rows(spark, [row(0, 7, 1.0)]))
    assert none.collect() == []
    assert none.dtypes == [("subject_id", "int"), ("results", "bigint"), ("plain_average", "double"), ("fair_average", "double")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_grades(spark, scale):
    rows = scored_rows(read_table(spark, data_dir(scale), "grades")).select("student_id", "subject_id", "term_score").collect()
    results = [tuple(r) for r in rows if r[0] and r[1] and r[2] is not None and np.isfinite(r[2])]
    check(jobs.subject_difficulty(spark, data_dir(scale)), solved(results))
