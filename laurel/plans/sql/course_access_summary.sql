-- Access passes and failures per course.
SELECT course_id, count(*) AS ranked_rows,
       count(*) FILTER (WHERE access_score >= 8) AS passes,
       count(*) FILTER (WHERE access_score < 8) AS failures,
       count(*) FILTER (WHERE access_score IS NULL) AS no_score,
       CASE WHEN count(access_score) > 0
            THEN count(*) FILTER (WHERE access_score >= 8) / count(access_score) END AS pass_rate
FROM published_ranking GROUP BY course_id
