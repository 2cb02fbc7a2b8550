-- The merit ranking over grades plus the rows of every accepted upload.
WITH all_grades AS (
    SELECT row_id, student_id, student_name, year, semester, class_code, course_id, course_name, subject_id, subject_name, credit_hours, nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average, exam_score, final_average, outcome FROM grades
    UNION ALL
    SELECT row_id, student_id, student_name, year, semester, class_code, course_id, course_name, subject_id, subject_name, credit_hours, nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average, exam_score, final_average, outcome FROM (
        WITH checks AS (
            SELECT f.file_id, f.file_name, f.uploaded_at,
                   list_contains(f.sheet_names, 'Notas') AS has_grade_sheet,
                   list_sort(list_filter(['RM', 'Nome', 'Ano', 'Semestre', 'Turma', 'CodigoCurso', 'NomeCurso', 'CodigoDisciplina', 'Disciplina', 'CH', 'Nac1', 'PS1', 'Media1', 'Nac2', 'PS2', 'Media2', 'MediaParcial', 'NotaExame', 'MediaFinal', 'Resultado'], lambda h: NOT list_contains(f.header, h))) AS missing_headers,
                   list_filter(f.header, lambda h: NOT list_contains(['RM', 'Nome', 'Ano', 'Semestre', 'Turma', 'CodigoCurso', 'NomeCurso', 'CodigoDisciplina', 'Disciplina', 'CH', 'Nac1', 'PS1', 'Media1', 'Nac2', 'PS2', 'Media2', 'MediaParcial', 'NotaExame', 'MediaFinal', 'Resultado'], h)) AS extra_headers,
                   coalesce(c.grade_rows, 0) AS grade_rows,
                   coalesce(c.bad_number_cells, 0) AS bad_number_cells,
                   coalesce(c.overlong_cells, 0) AS overlong_cells
            FROM sheet_files f LEFT JOIN (
                SELECT file_id, count(*) AS grade_rows,
                       CAST(sum(CASE WHEN student_id IS NULL OR student_id = 'NaN' OR (regexp_full_match(student_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(student_id AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END + CASE WHEN year IS NULL OR year = 'NaN' OR (regexp_full_match(year, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(year AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END + CASE WHEN semester IS NULL OR semester = 'NaN' OR (regexp_full_match(semester, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(semester AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END + CASE WHEN course_id IS NULL OR course_id = 'NaN' OR (regexp_full_match(course_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(course_id AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END + CASE WHEN subject_id IS NULL OR subject_id = 'NaN' OR (regexp_full_match(subject_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(subject_id AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END + CASE WHEN credit_hours IS NULL OR credit_hours = 'NaN' OR (regexp_full_match(credit_hours, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(credit_hours AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END + CASE WHEN nac_1 IS NULL OR nac_1 = 'NaN' OR (regexp_full_match(nac_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(nac_1 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN ps_1 IS NULL OR ps_1 = 'NaN' OR (regexp_full_match(ps_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(ps_1 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN average_1 IS NULL OR average_1 = 'NaN' OR (regexp_full_match(average_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(average_1 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN nac_2 IS NULL OR nac_2 = 'NaN' OR (regexp_full_match(nac_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(nac_2 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN ps_2 IS NULL OR ps_2 = 'NaN' OR (regexp_full_match(ps_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(ps_2 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN average_2 IS NULL OR average_2 = 'NaN' OR (regexp_full_match(average_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(average_2 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN partial_average IS NULL OR partial_average = 'NaN' OR (regexp_full_match(partial_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(partial_average AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN exam_score IS NULL OR exam_score = 'NaN' OR (regexp_full_match(exam_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(exam_score AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END + CASE WHEN final_average IS NULL OR final_average = 'NaN' OR (regexp_full_match(final_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(final_average AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END) AS BIGINT) AS bad_number_cells,
                       CAST(sum(CASE WHEN length(student_name) > 255 THEN 1 ELSE 0 END + CASE WHEN length(class_code) > 10 THEN 1 ELSE 0 END + CASE WHEN length(course_name) > 255 THEN 1 ELSE 0 END + CASE WHEN length(subject_name) > 255 THEN 1 ELSE 0 END + CASE WHEN length(outcome) > 30 THEN 1 ELSE 0 END) AS BIGINT) AS overlong_cells
                FROM sheet_rows WHERE sheet_name = 'Notas' GROUP BY file_id
            ) c USING (file_id)
        ),
        accepted AS (SELECT file_id, file_name, uploaded_at FROM checks WHERE has_grade_sheet AND len(missing_headers) = 0 AND bad_number_cells = 0 AND overlong_cells = 0),
        spans AS (
            SELECT file_id, max(row_number) AS last_row FROM sheet_rows
            WHERE sheet_name = 'Notas' AND file_id IN (SELECT file_id FROM accepted) GROUP BY file_id
        )
        SELECT CAST((SELECT coalesce(max(row_id), 0) FROM grades)
                    + coalesce((SELECT sum(c.last_row) FROM spans c WHERE c.file_id < r.file_id), 0)
                    + r.row_number AS BIGINT) AS row_id,
               coalesce(CASE WHEN CASE WHEN student_id IS NULL OR student_id = 'NaN' OR (regexp_full_match(student_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(student_id AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END = 0 AND student_id <> 'NaN' THEN CAST(TRY_CAST(student_id AS DECIMAL(38, 6)) AS INTEGER) END, 0) AS student_id,
               coalesce(student_name, '') AS student_name,
               coalesce(CASE WHEN CASE WHEN year IS NULL OR year = 'NaN' OR (regexp_full_match(year, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(year AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END = 0 AND year <> 'NaN' THEN CAST(TRY_CAST(year AS DECIMAL(38, 6)) AS INTEGER) END, 0) AS year,
               coalesce(CASE WHEN CASE WHEN semester IS NULL OR semester = 'NaN' OR (regexp_full_match(semester, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(semester AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END = 0 AND semester <> 'NaN' THEN CAST(TRY_CAST(semester AS DECIMAL(38, 6)) AS INTEGER) END, 0) AS semester,
               coalesce(class_code, '') AS class_code,
               coalesce(CASE WHEN CASE WHEN course_id IS NULL OR course_id = 'NaN' OR (regexp_full_match(course_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(course_id AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END = 0 AND course_id <> 'NaN' THEN CAST(TRY_CAST(course_id AS DECIMAL(38, 6)) AS INTEGER) END, 0) AS course_id,
               coalesce(course_name, '') AS course_name,
               coalesce(CASE WHEN CASE WHEN subject_id IS NULL OR subject_id = 'NaN' OR (regexp_full_match(subject_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(subject_id AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END = 0 AND subject_id <> 'NaN' THEN CAST(TRY_CAST(subject_id AS DECIMAL(38, 6)) AS INTEGER) END, 0) AS subject_id,
               coalesce(subject_name, '') AS subject_name,
               coalesce(CASE WHEN CASE WHEN credit_hours IS NULL OR credit_hours = 'NaN' OR (regexp_full_match(credit_hours, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(credit_hours AS DECIMAL(38, 6))) <= 2147483647) THEN 0 ELSE 1 END = 0 AND credit_hours <> 'NaN' THEN CAST(TRY_CAST(credit_hours AS DECIMAL(38, 6)) AS INTEGER) END, 0) AS credit_hours,
               coalesce(CASE WHEN CASE WHEN nac_1 IS NULL OR nac_1 = 'NaN' OR (regexp_full_match(nac_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(nac_1 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND nac_1 <> 'NaN' THEN TRY_CAST(nac_1 AS DOUBLE) END, 0.0) AS nac_1,
               coalesce(CASE WHEN CASE WHEN ps_1 IS NULL OR ps_1 = 'NaN' OR (regexp_full_match(ps_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(ps_1 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND ps_1 <> 'NaN' THEN TRY_CAST(ps_1 AS DOUBLE) END, 0.0) AS ps_1,
               coalesce(CASE WHEN CASE WHEN average_1 IS NULL OR average_1 = 'NaN' OR (regexp_full_match(average_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(average_1 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND average_1 <> 'NaN' THEN TRY_CAST(average_1 AS DOUBLE) END, 0.0) AS average_1,
               coalesce(CASE WHEN CASE WHEN nac_2 IS NULL OR nac_2 = 'NaN' OR (regexp_full_match(nac_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(nac_2 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND nac_2 <> 'NaN' THEN TRY_CAST(nac_2 AS DOUBLE) END, 0.0) AS nac_2,
               coalesce(CASE WHEN CASE WHEN ps_2 IS NULL OR ps_2 = 'NaN' OR (regexp_full_match(ps_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(ps_2 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND ps_2 <> 'NaN' THEN TRY_CAST(ps_2 AS DOUBLE) END, 0.0) AS ps_2,
               coalesce(CASE WHEN CASE WHEN average_2 IS NULL OR average_2 = 'NaN' OR (regexp_full_match(average_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(average_2 AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND average_2 <> 'NaN' THEN TRY_CAST(average_2 AS DOUBLE) END, 0.0) AS average_2,
               coalesce(CASE WHEN CASE WHEN partial_average IS NULL OR partial_average = 'NaN' OR (regexp_full_match(partial_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(partial_average AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND partial_average <> 'NaN' THEN TRY_CAST(partial_average AS DOUBLE) END, 0.0) AS partial_average,
               coalesce(CASE WHEN CASE WHEN exam_score IS NULL OR exam_score = 'NaN' OR (regexp_full_match(exam_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(exam_score AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND exam_score <> 'NaN' THEN TRY_CAST(exam_score AS DOUBLE) END, 0.0) AS exam_score,
               coalesce(CASE WHEN CASE WHEN final_average IS NULL OR final_average = 'NaN' OR (regexp_full_match(final_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(final_average AS DOUBLE) IS NOT NULL) THEN 0 ELSE 1 END = 0 AND final_average <> 'NaN' THEN TRY_CAST(final_average AS DOUBLE) END, 0.0) AS final_average,
               coalesce(outcome, '') AS outcome,
               r.file_id, r.row_number
        FROM sheet_rows r
        WHERE r.sheet_name = 'Notas' AND r.file_id IN (SELECT file_id FROM accepted)
    )
),
eligible AS (
    SELECT student_id, student_name, year, semester, class_code, course_id, credit_hours,
           upper(rtrim(student_name)) AS name_key,
           upper(rtrim(class_code)) AS class_key,
           CAST(round(CASE WHEN semester = 1 THEN average_1 WHEN semester = 2 THEN final_average END * 1000000)
                AS HUGEINT) AS score_micro
    FROM all_grades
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
