-- Eligible credit hours per enrolment and semester, and the denominator the average divides by.
WITH hours AS (
    SELECT student_id, course_id, year, upper(rtrim(class_code)) AS class_key, min(class_code) AS class_code,
           CAST(sum(CASE WHEN semester = 1 THEN credit_hours END) AS BIGINT) AS hours_1,
           CAST(sum(CASE WHEN semester = 2 THEN credit_hours END) AS BIGINT) AS hours_2
    FROM grades
    WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
       OR (semester = 2 AND subject_id NOT IN (441, 448))
    GROUP BY student_id, course_id, year, upper(rtrim(class_code))
)
SELECT student_id, course_id, year, class_code, hours_1, hours_2, coalesce(hours_1, hours_2) AS denominator
FROM hours
