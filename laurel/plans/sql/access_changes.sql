-- Students whose platform access differs between the published ranking and one computed now.
WITH ranking AS (
    WITH eligible AS (
        SELECT student_id, student_name, year, semester, class_code, course_id, credit_hours,
               upper(rtrim(student_name)) AS name_key,
               upper(rtrim(class_code)) AS class_key,
               CAST(round(CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END * 1000000)
                    AS HUGEINT) AS score_micro
        FROM grades
        WHERE (semester = 1 AND subject_id NOT IN (441, 448, 2627, 3528))
           OR (semester = 2 AND subject_id NOT IN (441, 448))
    ),
    -- Hours of each enrolment by semester: it divides by those of semester 1 if it has any, else of semester 2.
    enrolments AS (
        SELECT student_id, course_id, year, class_key,
               sum(credit_hours) FILTER (WHERE semester = 1) AS first_hours,
               sum(credit_hours) FILTER (WHERE semester = 2) AS second_hours
        FROM eligible
        GROUP BY ALL
    ),
    results AS (
        SELECT e.student_id, e.name_key, e.year, e.semester, e.class_key, e.course_id,
               min(e.student_name) AS student_name,
               min(e.class_code) AS class_code,
               count(*) AS subject_count,
               sum(e.credit_hours * e.score_micro) AS n,
               coalesce(any_value(first_hours), any_value(second_hours)) AS d
        FROM eligible e
        JOIN enrolments USING (student_id, course_id, year, class_key)
        GROUP BY e.student_id, e.name_key, e.year, e.semester, e.class_key, e.course_id
    ),
    rounded AS (
        SELECT *,
               sign(n) * ((2 * abs(n) + 1000 * d) // (2000 * d)) AS merit_units,
               sign(n) * ((2 * abs(n) + 100000 * d) // (200000 * d)) AS access_units,
               substr(class_key, 1, 1) AS series
        FROM results
    ),
    ranked AS (
        SELECT *,
               dense_rank() OVER (PARTITION BY course_id, series ORDER BY merit_units DESC NULLS LAST) AS merit_rank,
               count(*) OVER (PARTITION BY course_id, series, merit_units) AS ties
        FROM rounded
    )
    SELECT student_id, student_name, year, semester, class_code, course_id,
           CAST(subject_count AS INTEGER) AS subject_count,
           CAST(merit_units AS DOUBLE) / 1000 AS merit_average,
           CAST(merit_rank AS INTEGER) AS merit_rank,
           CAST(CASE merit_rank WHEN 1 THEN (2 * 7000 + ties) // (2 * ties)
                                WHEN 2 THEN (2 * 5000 + ties) // (2 * ties)
                                WHEN 3 THEN (2 * 3000 + ties) // (2 * ties) END AS DOUBLE) / 100 AS award_pct,
           CAST(CASE WHEN access_units >= 775 AND access_units < 800 THEN 800 ELSE access_units END AS DOUBLE) / 100
               AS access_score
    FROM ranked
),
scores AS (
    SELECT student_id, access_score AS old_score, NULL AS new_score FROM published_ranking
    UNION ALL
    SELECT student_id, NULL, access_score FROM ranking
),
best AS (
    SELECT student_id, max(old_score) FILTER (WHERE NOT isnan(old_score)) AS old_score,
           max(new_score) FILTER (WHERE NOT isnan(new_score)) AS new_score
    FROM scores GROUP BY student_id
)
SELECT student_id, CASE WHEN new_score >= 8 THEN 'grant' ELSE 'withdraw' END AS change, old_score, new_score
FROM best
WHERE coalesce(old_score >= 8, false) <> coalesce(new_score >= 8, false)
