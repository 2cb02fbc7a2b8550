-- Semester-2 results divided by their enrolment's semester-1 hours.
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
           sum(CASE WHEN semester = 1 THEN credit_hours END) AS hours_1,
           sum(CASE WHEN semester = 2 THEN credit_hours END) AS hours_2
    FROM eligible GROUP BY student_id, course_id, year, class_key
),
results AS (
    SELECT e.student_id, e.year, e.semester, e.course_id, min(e.student_name) AS student_name,
           min(e.class_code) AS class_code, sum(e.credit_hours * e.score_micro) AS n,
           any_value(h.hours_1) AS hours_1, any_value(h.hours_2) AS hours_2
    FROM eligible e JOIN hours h USING (student_id, course_id, year, class_key)
    GROUP BY e.student_id, e.name_key, e.year, e.semester, e.class_key, e.course_id
)
SELECT student_id, student_name, year, semester, class_code, course_id,
       CAST(hours_2 AS BIGINT) AS own_hours, CAST(hours_1 AS BIGINT) AS used_hours,
       CAST(sign(n) * ((2 * abs(n) + 1000 * hours_1) // (2000 * hours_1)) AS DOUBLE) / 1000 AS merit_average
FROM results
WHERE semester = 2 AND hours_1 IS NOT NULL
