-- The published ranking of course 189, by series.
SELECT course_id, class_code, merit_average, merit_rank, award_pct, access_score
FROM published_ranking
WHERE course_id = 189
ORDER BY substr(class_code, 1, 1)
