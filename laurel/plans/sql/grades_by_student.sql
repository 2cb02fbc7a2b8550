-- Grade rows of the student on the first stored grade row.
SELECT * FROM grades WHERE student_id = (SELECT student_id FROM grades ORDER BY row_id LIMIT 1)
