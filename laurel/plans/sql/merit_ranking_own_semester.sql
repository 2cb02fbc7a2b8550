-- Merit ranking with each semester divided by its own eligible hours, in plain SQL over a `grades` view.
-- Exact arithmetic: scores in millionths, rounding half away from zero by integer division.
WITH eligible AS (
    SELECT student_id, student_name, year, semester, class_code, course_id, credit_hours,
           upper(rtrim(student_name)) AS name_key,
           upper(rtrim(class_code)) AS class_key,
           CAST(round(CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END * 1000000)
                AS HUGEINT) AS score_micro
    FROM grades
    WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
       OR (semester = 2 AND subject_id NOT IN (441, 448))
),
totals AS (
    SELECT student_id, name_key, year, semester, class_key, course_id,
           min(student_name) AS student_name, min(class_code) AS class_code,
           count(*) AS subject_count, sum(credit_hours * score_micro) AS n, sum(credit_hours) AS hours
    FROM eligible
    GROUP BY ALL
),
-- A result divides by the hours that its enrolment has in the same semester.
results AS (
    SELECT *, sum(hours) OVER enrolment AS d
    FROM totals
    WINDOW enrolment AS (PARTITION BY student_id, course_id, year, class_key, semester)
),
rounded AS (
    SELECT *,
           sign(n) * ((2 * abs(n) + 1000 * d) // (2000 * d)) AS merit_units,
           sign(n) * ((2 * abs(n) + 100000 * d) // (200000 * d)) AS access_units,
           substr(class_key, 1, 1) AS series
    FROM results
),
ranked AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY course_id, series ORDER BY merit_units DESC NULLS LAST) AS merit_rank,
           count(*) OVER (PARTITION BY course_id, series, merit_units) AS ties
    FROM rounded
)
SELECT student_id, student_name, year, semester, class_code, course_id,
       CAST(subject_count AS INTEGER) AS subject_count,
       CAST(merit_units AS DOUBLE) / 1000 AS merit_average,
       CAST(merit_rank AS INTEGER) AS merit_rank,
       CAST(CASE merit_rank WHEN 1 THEN (2 * 7000 + ties) // (2 * ties)
                            WHEN 2 THEN (2 * 5000 + ties) // (2 * ties)
                            WHEN 3 THEN (2 * 3000 + ties) // (2 * ties) END AS DOUBLE) / 100 AS award_pct,
       CAST(CASE WHEN access_units >= 775 AND access_units < 800 THEN 800 ELSE access_units END AS DOUBLE) / 100
           AS access_score
FROM ranked
