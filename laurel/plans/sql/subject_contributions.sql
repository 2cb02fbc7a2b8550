-- What each eligible row adds to its merit average.
WITH eligible AS (
    SELECT *, upper(rtrim(class_code)) AS class_key,
           CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END AS term_score
    FROM grades
    WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
       OR (semester = 2 AND subject_id NOT IN (441, 448))
),
hours AS (
    SELECT student_id, course_id, year, class_key,
           sum(CASE WHEN semester = 1 THEN credit_hours END) AS hours_1,
           sum(CASE WHEN semester = 2 THEN credit_hours END) AS hours_2
    FROM eligible GROUP BY student_id, course_id, year, class_key
)
SELECT e.row_id, e.student_id, e.course_id, e.year, e.semester, e.class_code,
       e.credit_hours * e.term_score / coalesce(h.hours_1, h.hours_2) AS contribution,
       (e.semester = 1 OR h.hours_1 IS NULL) AS own_semester_hours
FROM eligible e JOIN hours h USING (student_id, course_id, year, class_key)
