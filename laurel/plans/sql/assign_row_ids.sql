-- Grades numbered 1..n in the order of their 20 columns.
SELECT student_id, student_name, year, semester, class_code, course_id, course_name, subject_id, subject_name,
       credit_hours, nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average, exam_score, final_average,
       outcome,
       row_number() OVER (ORDER BY student_id NULLS FIRST, student_name NULLS FIRST, year NULLS FIRST,
                          semester NULLS FIRST, class_code NULLS FIRST, course_id NULLS FIRST,
                          course_name NULLS FIRST, subject_id NULLS FIRST, subject_name NULLS FIRST,
                          credit_hours NULLS FIRST, nac_1 NULLS FIRST, ps_1 NULLS FIRST, average_1 NULLS FIRST,
                          nac_2 NULLS FIRST, ps_2 NULLS FIRST, average_2 NULLS FIRST,
                          partial_average NULLS FIRST, exam_score NULLS FIRST, final_average NULLS FIRST,
                          outcome NULLS FIRST) AS row_id
FROM grades
