-- Published rows that break a ranking rule.
WITH r AS (SELECT *, substr(class_code, 1, 1) AS series FROM published_ranking),
checked AS (
    SELECT row_id, merit_rank, award_pct, access_score,
           dense_rank() OVER (PARTITION BY course_id, series ORDER BY merit_average DESC NULLS LAST) AS expected_rank,
           count(*) OVER (PARTITION BY course_id, series, merit_rank) AS holders
    FROM r
)
SELECT row_id,
       merit_rank IS NOT DISTINCT FROM expected_rank AS rank_ok,
       award_pct IS NOT DISTINCT FROM
           CAST(CASE merit_rank WHEN 1 THEN (2 * 7000 + holders) // (2 * holders)
                                WHEN 2 THEN (2 * 5000 + holders) // (2 * holders)
                                WHEN 3 THEN (2 * 3000 + holders) // (2 * holders) END AS DOUBLE) / 100 AS award_ok,
       (access_score IS NULL OR NOT (access_score >= 7.75 AND access_score < 8)) AS access_ok
FROM checked
WHERE NOT (merit_rank IS NOT DISTINCT FROM expected_rank
           AND award_pct IS NOT DISTINCT FROM
               CAST(CASE merit_rank WHEN 1 THEN (2 * 7000 + holders) // (2 * holders)
                                    WHEN 2 THEN (2 * 5000 + holders) // (2 * holders)
                                    WHEN 3 THEN (2 * 3000 + holders) // (2 * holders) END AS DOUBLE) / 100
           AND (access_score IS NULL OR NOT (access_score >= 7.75 AND access_score < 8)))
