-- Grade rows that count toward the merit average, with the score each contributes.
SELECT row_id, student_id, student_name, year, semester, class_code, course_id, subject_id, credit_hours,
       CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END AS term_score
FROM grades
WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
   OR (semester = 2 AND subject_id NOT IN (441, 448))
