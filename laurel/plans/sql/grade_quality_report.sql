-- Per course: the data problems in grades that bear on the ranking.
WITH scored AS (
    SELECT *, CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END AS term_score
    FROM grades
),
groups AS (
    SELECT course_id, count(*) AS n
    FROM grades
    GROUP BY student_id, student_name, year, semester, class_code, course_id, course_name, subject_id,
             subject_name, credit_hours, nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average,
             exam_score, final_average, outcome
),
dups AS (SELECT course_id, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows FROM groups GROUP BY course_id)
SELECT s.course_id, count(*) AS rows, any_value(d.duplicate_rows) AS duplicate_rows,
       count(*) FILTER (WHERE student_id = 0) AS blank_student_rows,
       count(*) FILTER (WHERE credit_hours = 0) AS zero_hour_rows,
       count(*) FILTER (WHERE semester NOT IN (1, 2)) AS unknown_semester_rows,
       count(*) FILTER (WHERE ((semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
                            OR (semester = 2 AND subject_id NOT IN (441, 448))) AND term_score IS NULL)
           AS null_score_rows,
       count(*) FILTER (WHERE term_score < 0 OR term_score > 100) AS out_of_range_rows
FROM scored s JOIN dups d USING (course_id)
GROUP BY s.course_id
