-- Each student's best rank per course and term, and the change since their previous ranked term.
WITH per_term AS (
    SELECT student_id, course_id, year, semester,
           min(coalesce(merit_rank, 2147483647)) AS r
    FROM published_ranking
    GROUP BY student_id, course_id, year, semester
),
best AS (
    SELECT t.student_id, t.course_id, t.year, t.semester,
           CASE WHEN t.r <> 2147483647 THEN CAST(t.r AS INTEGER) END AS best_rank,
           (SELECT max(p.merit_average) FROM published_ranking p
            WHERE p.student_id = t.student_id AND p.course_id = t.course_id AND p.year = t.year
              AND p.semester = t.semester AND coalesce(p.merit_rank, 2147483647) = t.r) AS best_average
    FROM per_term t
)
SELECT student_id, course_id, year, semester, best_rank, best_average,
       lag(best_rank) OVER (PARTITION BY student_id, course_id ORDER BY year, semester) AS previous_rank,
       lag(best_rank) OVER (PARTITION BY student_id, course_id ORDER BY year, semester) - best_rank AS rank_change
FROM best
