-- Grade rows of subject 441.
SELECT * FROM grades WHERE subject_id = 441
