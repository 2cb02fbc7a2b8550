-- Scholarship holders by course, series, rank and student.
SELECT row_id, course_id, substr(class_code, 1, 1) AS series, class_code, student_id, student_name, year,
       semester, merit_rank, award_pct
FROM published_ranking
WHERE award_pct IS NOT NULL
ORDER BY course_id, series, merit_rank, student_id
