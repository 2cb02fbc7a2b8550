-- The published ranking by course and series, without student identity.
SELECT course_id, class_code, merit_average, merit_rank, award_pct, access_score
FROM published_ranking
ORDER BY course_id, substr(class_code, 1, 1)
