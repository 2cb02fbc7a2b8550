-- Eligible grade rows whose term score is missing.
SELECT row_id, student_id, course_id, year, semester, subject_id
FROM grades
WHERE ((semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528) AND average_1 IS NULL)
    OR (semester = 2 AND subject_id NOT IN (441, 448) AND final_average IS NULL))
