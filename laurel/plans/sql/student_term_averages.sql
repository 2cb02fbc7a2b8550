-- Term averages and access scores without ranking, flagging scores lifted to the access threshold.
WITH eligible AS (
    SELECT student_id, student_name, year, semester, class_code, course_id, credit_hours,
           upper(rtrim(student_name)) AS name_key, upper(rtrim(class_code)) AS class_key,
           CAST(round(CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END * 1000000)
                AS HUGEINT) AS score_micro
    FROM grades
    WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
       OR (semester = 2 AND subject_id NOT IN (441, 448))
),
hours AS (
    SELECT student_id, course_id, year, class_key,
           coalesce(sum(CASE WHEN semester = 1 THEN credit_hours END),
                    sum(CASE WHEN semester = 2 THEN credit_hours END)) AS d
    FROM eligible GROUP BY student_id, course_id, year, class_key
),
results AS (
    SELECT e.student_id, e.year, e.semester, e.course_id, min(e.student_name) AS student_name,
           min(e.class_code) AS class_code, count(*) AS subject_count,
           sum(e.credit_hours * e.score_micro) AS n, any_value(h.d) AS d
    FROM eligible e JOIN hours h USING (student_id, course_id, year, class_key)
    GROUP BY e.student_id, e.name_key, e.year, e.semester, e.class_key, e.course_id
),
rounded AS (
    SELECT *,
           sign(n) * ((2 * abs(n) + 1000 * d) // (2000 * d)) AS merit_units,
           sign(n) * ((2 * abs(n) + 100000 * d) // (200000 * d)) AS access_units
    FROM results
)
SELECT student_id, student_name, year, semester, class_code, course_id,
       CAST(subject_count AS INTEGER) AS subject_count,
       CAST(n AS DOUBLE) / 1000000 / d AS raw_average,
       CAST(merit_units AS DOUBLE) / 1000 AS merit_average,
       CAST(CASE WHEN access_units >= 775 AND access_units < 800 THEN 800 ELSE access_units END AS DOUBLE) / 100
           AS access_score,
       coalesce(access_units >= 775 AND access_units < 800, false) AS lifted
FROM rounded
