-- Size of each ranking cohort.
SELECT course_id, substr(class_code, 1, 1) AS series, count(*) AS ranked_rows,
       count(DISTINCT student_id) AS students, count(DISTINCT upper(rtrim(class_code))) AS classes,
       max(merit_rank) AS top_rank
FROM published_ranking GROUP BY course_id, substr(class_code, 1, 1)
