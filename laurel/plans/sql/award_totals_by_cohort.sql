-- Scholarship totals and shared ranks per course and series.
WITH per_rank AS (
    SELECT course_id, substr(class_code, 1, 1) AS series, merit_rank, count(*) AS n,
           sum(CAST(award_pct AS DECIMAL(20, 6))) AS total
    FROM published_ranking WHERE award_pct IS NOT NULL
    GROUP BY course_id, substr(class_code, 1, 1), merit_rank
)
SELECT course_id, series, CAST(sum(n) AS BIGINT) AS awarded_rows, CAST(sum(total) AS DOUBLE) AS award_total,
       count(*) FILTER (WHERE n >= 2) AS shared_ranks
FROM per_rank GROUP BY course_id, series
