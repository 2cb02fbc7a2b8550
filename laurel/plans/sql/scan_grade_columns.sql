-- The ranking-relevant columns of grades.
SELECT row_id, student_id, course_id, subject_id, class_code, credit_hours, average_1, final_average FROM grades
