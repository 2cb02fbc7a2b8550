-- Courses with their prevailing name, spelling count, rows and students.
WITH names AS (SELECT course_id, course_name, count(*) AS n FROM grades GROUP BY course_id, course_name)
SELECT n.course_id, first(n.course_name ORDER BY n.n DESC, n.course_name) AS course_name,
       count(*) AS spellings, CAST(sum(n.n) AS BIGINT) AS rows,
       (SELECT count(DISTINCT g.student_id) FROM grades g WHERE g.course_id = n.course_id) AS students
FROM names n GROUP BY n.course_id
