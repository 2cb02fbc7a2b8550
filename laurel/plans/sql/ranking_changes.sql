-- Results added, removed or changed between the published ranking and one computed now.
WITH fresh AS (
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
    totals AS (
        SELECT student_id, name_key, year, semester, class_key, course_id,
               min(student_name) AS student_name, min(class_code) AS class_code,
               count(*) AS subject_count, sum(credit_hours * score_micro) AS n, sum(credit_hours) AS hours
        FROM eligible
        GROUP BY ALL
    ),
    -- An enrolment divides by its hours of semester 1, or by all its hours if it has none there.
    results AS (
        SELECT *, coalesce(sum(hours) FILTER (WHERE semester = 1) OVER enrolment, sum(hours) OVER enrolment) AS d
        FROM totals
        WINDOW enrolment AS (PARTITION BY student_id, course_id, year, class_key)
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
new_side AS (
    SELECT student_id, upper(rtrim(student_name)) AS name_key, year, semester, upper(rtrim(class_code)) AS class_key,
           course_id, min(student_name) AS new_name, min(class_code) AS new_class,
           min(merit_rank) AS new_rank, min(award_pct) AS new_award, min(merit_average) AS new_average,
           min(access_score) AS new_access
    FROM fresh GROUP BY ALL
),
old_side AS (
    SELECT student_id, upper(rtrim(student_name)) AS name_key, year, semester, upper(rtrim(class_code)) AS class_key,
           course_id, min(student_name) AS old_name, min(class_code) AS old_class,
           min({'r': row_id, 'rank': merit_rank, 'award': award_pct, 'average': merit_average,
                'access': access_score}) AS first_old,
           true AS present
    FROM published_ranking GROUP BY ALL
),
old_first AS (
    SELECT * EXCLUDE (first_old), first_old.rank AS old_rank, first_old.award AS old_award,
           first_old.average AS old_average, first_old.access AS old_access
    FROM old_side
),
joined AS (
    SELECT * FROM old_first FULL OUTER JOIN new_side USING (student_id, name_key, year, semester, class_key, course_id)
)
SELECT student_id, least(old_name, new_name) AS student_name, year, semester,
       least(old_class, new_class) AS class_code, course_id,
       CASE WHEN present IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'changed' END AS status,
       old_rank, new_rank, old_award, new_award, old_average, new_average
FROM joined
WHERE present IS NULL OR new_name IS NULL
   OR old_rank IS DISTINCT FROM new_rank OR old_award IS DISTINCT FROM new_award
   OR old_average IS DISTINCT FROM new_average OR old_access IS DISTINCT FROM new_access
