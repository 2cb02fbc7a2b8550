-- Rows whose access score grants the learning platform.
SELECT count(*) FILTER (WHERE access_score >= 8) AS passes FROM published_ranking
