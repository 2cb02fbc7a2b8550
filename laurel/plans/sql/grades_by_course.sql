-- Grade rows of course 189.
SELECT * FROM grades WHERE course_id = 189
