-- Stored marks and credit hours that merging the uploads would change.
WITH judged AS (
    SELECT f.file_id, f.file_name, f.uploaded_at,
           list_contains(f.sheet_names, 'Notas')
           AND list_has_all(f.header, ['RM', 'Nome', 'Ano', 'Semestre', 'Turma', 'CodigoCurso', 'NomeCurso', 'CodigoDisciplina',
                                       'Disciplina', 'CH', 'Nac1', 'PS1', 'Media1', 'Nac2', 'PS2', 'Media2', 'MediaParcial',
                                       'NotaExame', 'MediaFinal', 'Resultado'])
           AND NOT EXISTS (
               SELECT 1 FROM sheet_rows r WHERE r.file_id = f.file_id AND r.sheet_name = 'Notas' AND (
                   len(list_filter([student_id, year, semester, course_id, subject_id, credit_hours], lambda c: c <> 'NaN' AND NOT
                       coalesce(regexp_full_match(c, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(TRY_CAST(c AS DECIMAL(38, 6))) <= 2147483647, false))) > 0
                   OR len(list_filter([nac_1, ps_1, average_1, nac_2, ps_2, average_2, partial_average, exam_score, final_average],
                       lambda c: c <> 'NaN' AND NOT regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) > 0
                   OR length(student_name) > 255 OR length(class_code) > 10 OR length(course_name) > 255
                   OR length(subject_name) > 255 OR length(outcome) > 30)) AS accepted
    FROM sheet_files f
),
latest AS (
    SELECT * FROM judged WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) = 1
),
typed AS (
    SELECT coalesce(CAST(TRY_CAST(nullif(student_id, 'NaN') AS DECIMAL(38, 6)) AS INTEGER), 0) AS student_id,
           coalesce(CAST(TRY_CAST(nullif(year, 'NaN') AS DECIMAL(38, 6)) AS INTEGER), 0) AS year,
           coalesce(CAST(TRY_CAST(nullif(semester, 'NaN') AS DECIMAL(38, 6)) AS INTEGER), 0) AS semester,
           coalesce(CAST(TRY_CAST(nullif(course_id, 'NaN') AS DECIMAL(38, 6)) AS INTEGER), 0) AS course_id,
           coalesce(CAST(TRY_CAST(nullif(subject_id, 'NaN') AS DECIMAL(38, 6)) AS INTEGER), 0) AS subject_id,
           coalesce(CAST(TRY_CAST(nullif(credit_hours, 'NaN') AS DECIMAL(38, 6)) AS INTEGER), 0) AS credit_hours,
           coalesce(TRY_CAST(nullif(nac_1, 'NaN') AS DOUBLE), 0) AS nac_1,
           coalesce(TRY_CAST(nullif(ps_1, 'NaN') AS DOUBLE), 0) AS ps_1,
           coalesce(TRY_CAST(nullif(average_1, 'NaN') AS DOUBLE), 0) AS average_1,
           coalesce(TRY_CAST(nullif(nac_2, 'NaN') AS DOUBLE), 0) AS nac_2,
           coalesce(TRY_CAST(nullif(ps_2, 'NaN') AS DOUBLE), 0) AS ps_2,
           coalesce(TRY_CAST(nullif(average_2, 'NaN') AS DOUBLE), 0) AS average_2,
           coalesce(TRY_CAST(nullif(partial_average, 'NaN') AS DOUBLE), 0) AS partial_average,
           coalesce(TRY_CAST(nullif(exam_score, 'NaN') AS DOUBLE), 0) AS exam_score,
           coalesce(TRY_CAST(nullif(final_average, 'NaN') AS DOUBLE), 0) AS final_average,
           upper(rtrim(coalesce(class_code, ''))) AS class_key, file_id, uploaded_at, row_number
    FROM sheet_rows JOIN latest USING (file_id) WHERE sheet_name = 'Notas'
),
uploaded AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY student_id, year, semester, class_key, course_id, subject_id
                               ORDER BY uploaded_at DESC, file_id DESC, row_number DESC) = 1
),
stored AS (
    SELECT *, upper(rtrim(class_code)) AS class_key FROM grades
    QUALIFY row_number() OVER (PARTITION BY student_id, year, semester, class_key, course_id, subject_id ORDER BY row_id DESC) = 1
),
compared AS (
    SELECT s.student_id, s.year, s.semester, s.class_code, s.course_id, s.subject_id, u.file_id,
           unnest(['credit_hours', 'nac_1', 'ps_1', 'average_1', 'nac_2', 'ps_2', 'average_2', 'partial_average', 'exam_score', 'final_average']) AS field,
           unnest([CAST(s.credit_hours AS DOUBLE), CAST(s.nac_1 AS DOUBLE), CAST(s.ps_1 AS DOUBLE), CAST(s.average_1 AS DOUBLE), CAST(s.nac_2 AS DOUBLE), CAST(s.ps_2 AS DOUBLE), CAST(s.average_2 AS DOUBLE), CAST(s.partial_average AS DOUBLE), CAST(s.exam_score AS DOUBLE), CAST(s.final_average AS DOUBLE)]) AS old_value,
           unnest([CAST(u.credit_hours AS DOUBLE), CAST(u.nac_1 AS DOUBLE), CAST(u.ps_1 AS DOUBLE), CAST(u.average_1 AS DOUBLE), CAST(u.nac_2 AS DOUBLE), CAST(u.ps_2 AS DOUBLE), CAST(u.average_2 AS DOUBLE), CAST(u.partial_average AS DOUBLE), CAST(u.exam_score AS DOUBLE), CAST(u.final_average AS DOUBLE)]) AS new_value
    FROM stored s JOIN uploaded u USING (student_id, year, semester, class_key, course_id, subject_id)
    WHERE 0 NOT IN (s.student_id, s.year, s.semester, s.course_id, s.subject_id) AND class_key <> ''
)
SELECT student_id, year, semester, class_code, course_id, subject_id, field, old_value, new_value, file_id
FROM compared WHERE old_value IS DISTINCT FROM new_value
