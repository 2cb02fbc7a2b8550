-- Student terms with grade rows but no eligible row.
SELECT student_id, min(student_name) AS student_name, year, semester, min(class_code) AS class_code, course_id,
       count(*) AS rows,
       CASE WHEN semester IN (1, 2) THEN 'excluded_subject' ELSE 'semester' END AS reason
FROM grades
GROUP BY student_id, upper(rtrim(student_name)), year, semester, upper(rtrim(class_code)), course_id
HAVING count(*) FILTER (WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
                           OR (semester = 2 AND subject_id NOT IN (441, 448))) = 0
