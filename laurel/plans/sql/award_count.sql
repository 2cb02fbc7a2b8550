-- Scholarships granted.
SELECT count(award_pct) AS award_count FROM published_ranking
