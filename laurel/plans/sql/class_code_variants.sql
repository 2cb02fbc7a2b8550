-- Enrolments whose class code occurs in several exact spellings.
SELECT student_id, course_id, year, min(class_code) AS class_code,
       list_sort(list(DISTINCT class_code)) AS spellings, count(*) AS rows
FROM grades
GROUP BY student_id, course_id, year, upper(rtrim(class_code))
HAVING count(DISTINCT class_code) >= 2
