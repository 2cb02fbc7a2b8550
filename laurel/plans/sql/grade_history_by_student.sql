-- Grade rows of the student on the first stored grade row, with term score, whether each counted and what it added.
WITH chosen AS (SELECT student_id FROM grades ORDER BY row_id LIMIT 1),
own AS (
    SELECT *, upper(rtrim(class_code)) AS class_key,
           CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END AS term_score,
           coalesce((semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
                    OR (semester = 2 AND subject_id NOT IN (441, 448)), false) AS counted
    FROM grades WHERE student_id = (SELECT student_id FROM chosen)
),
hours AS (
    SELECT student_id, course_id, year, class_key,
           coalesce(sum(CASE WHEN semester = 1 THEN credit_hours END),
                    sum(CASE WHEN semester = 2 THEN credit_hours END)) AS d
    FROM own WHERE counted GROUP BY student_id, course_id, year, class_key
)
SELECT o.row_id, o.student_id, o.student_name, o.year, o.semester, o.class_code, o.course_id, o.subject_id,
       o.credit_hours, o.term_score, o.counted,
       CASE WHEN o.counted THEN o.credit_hours * o.term_score / h.d END AS contribution
FROM own o LEFT JOIN hours h USING (student_id, course_id, year, class_key)
