-- Rows whose access score is below the threshold.
SELECT count(*) FILTER (WHERE access_score < 8) AS failures FROM published_ranking
