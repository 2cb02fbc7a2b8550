-- Subjects with their prevailing name and credit hours, rows and courses.
WITH names AS (SELECT subject_id, subject_name, count(*) AS n FROM grades GROUP BY subject_id, subject_name),
hours AS (SELECT subject_id, credit_hours, count(*) AS n FROM grades GROUP BY subject_id, credit_hours)
SELECT n.subject_id, first(n.subject_name ORDER BY n.n DESC, n.subject_name) AS subject_name,
       (SELECT first(h.credit_hours ORDER BY h.n DESC, h.credit_hours) FROM hours h
        WHERE h.subject_id = n.subject_id) AS credit_hours,
       CAST(sum(n.n) AS BIGINT) AS rows,
       (SELECT count(DISTINCT g.course_id) FROM grades g WHERE g.subject_id = n.subject_id) AS courses
FROM names n GROUP BY n.subject_id
