-- The older ranking layout read back after course_id was added: every row, course_id null.
SELECT row_id, student_id, student_name, year, semester, class_code, subject_count, merit_average, merit_rank,
       award_pct, access_score, CAST(NULL AS INTEGER) AS course_id
FROM published_ranking
