-- Grades without rows that repeat one with a smaller row_id in all other columns.
SELECT min(row_id) AS row_id, student_id, student_name, year, semester, class_code, course_id, course_name, subject_id, subject_name, credit_hours,
       nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average, exam_score, final_average, outcome
FROM grades
GROUP BY ALL
