-- Groups of grade rows equal in all columns but row_id.
SELECT min(row_id) AS first_row_id, count(*) AS copies, student_id, course_id, year, semester, subject_id
FROM grades
GROUP BY student_id, student_name, year, semester, class_code, course_id, course_name, subject_id, subject_name,
         credit_hours, nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average, exam_score, final_average,
         outcome
HAVING count(*) >= 2
