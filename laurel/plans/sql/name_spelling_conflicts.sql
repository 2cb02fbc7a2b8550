-- Student ids written with two or more names (ignoring case and trailing spaces).
WITH names AS (
    SELECT student_id, min(student_name) AS student_name
    FROM grades GROUP BY student_id, upper(rtrim(student_name))
)
SELECT student_id, count(*) AS spellings, list_sort(list(student_name)) AS names
FROM names GROUP BY student_id HAVING count(*) >= 2
