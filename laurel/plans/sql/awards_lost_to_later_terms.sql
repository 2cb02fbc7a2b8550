-- Awards as of a result's own term that it no longer has in the ranking of all terms. Every term is ranked anew.
WITH terms AS (SELECT DISTINCT year AS as_of_year, semester AS as_of_semester FROM grades),
eligible AS (
    SELECT as_of_year, as_of_semester, student_id, student_name, year, semester, class_code, course_id, credit_hours,
           upper(rtrim(student_name)) AS name_key,
           upper(rtrim(class_code)) AS class_key,
           CAST(round(CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END * 1000000)
                AS HUGEINT) AS score_micro
    FROM grades JOIN terms ON (year, semester) <= (as_of_year, as_of_semester)
    WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
       OR (semester = 2 AND subject_id NOT IN (441, 448))
),
-- Hours of each enrolment by semester: it divides by those of semester 1 if it has any, else of semester 2.
enrolments AS (
    SELECT as_of_year, as_of_semester, student_id, course_id, year, class_key,
           sum(credit_hours) FILTER (WHERE semester = 1) AS first_hours,
           sum(credit_hours) FILTER (WHERE semester = 2) AS second_hours
    FROM eligible
    GROUP BY ALL
),
results AS (
    SELECT as_of_year, as_of_semester, e.student_id, e.name_key, e.year, e.semester, e.class_key, e.course_id,
           min(e.student_name) AS student_name,
           min(e.class_code) AS class_code,
           count(*) AS subject_count,
           sum(e.credit_hours * e.score_micro) AS n,
           coalesce(any_value(first_hours), any_value(second_hours)) AS d
    FROM eligible e
    JOIN enrolments USING (as_of_year, as_of_semester, student_id, course_id, year, class_key)
    GROUP BY as_of_year, as_of_semester, e.student_id, e.name_key, e.year, e.semester, e.class_key, e.course_id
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
           dense_rank() OVER (PARTITION BY as_of_year, as_of_semester, course_id, series ORDER BY merit_units DESC NULLS LAST) AS merit_rank,
           count(*) OVER (PARTITION BY as_of_year, as_of_semester, course_id, series, merit_units) AS ties
    FROM rounded
),
own AS (SELECT * FROM ranked WHERE merit_rank <= 3 AND (year, semester) = (as_of_year, as_of_semester)),
without AS (
    SELECT student_id, name_key, year, semester, class_key, course_id, min((as_of_year, as_of_semester)) AS first_term,
           max(merit_rank) AS final_rank
    FROM ranked WHERE merit_rank > 3 GROUP BY ALL
)
SELECT student_id, student_name, year, semester, class_code, course_id,
       CAST(merit_rank AS INTEGER) AS own_rank,
       CAST((2 * CASE merit_rank WHEN 1 THEN 7000 WHEN 2 THEN 5000 ELSE 3000 END + ties) // (2 * ties) AS DOUBLE) / 100 AS own_award,
       first_term[1] AS lost_year, first_term[2] AS lost_semester, CAST(final_rank AS INTEGER) AS final_rank
FROM own JOIN without USING (student_id, name_key, year, semester, class_key, course_id)
