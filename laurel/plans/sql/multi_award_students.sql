-- Students holding scholarships on two or more ranking rows.
SELECT student_id, count(*) AS awards, CAST(sum(CAST(award_pct AS DECIMAL(20, 6))) AS DOUBLE) AS award_total,
       count(DISTINCT course_id) AS courses
FROM published_ranking WHERE award_pct IS NOT NULL
GROUP BY student_id HAVING count(*) >= 2
