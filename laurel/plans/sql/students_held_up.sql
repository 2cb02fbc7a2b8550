-- Student terms that stand in rejected uploads only, with the latest upload that has them.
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
held AS (
    SELECT TRY_CAST(TRY_CAST(student_id AS DECIMAL(38, 6)) AS INTEGER) AS student_id,
           TRY_CAST(TRY_CAST(year AS DECIMAL(38, 6)) AS INTEGER) AS year,
           TRY_CAST(TRY_CAST(semester AS DECIMAL(38, 6)) AS INTEGER) AS semester, file_id
    FROM sheet_rows
    WHERE sheet_name = 'Notas'
      AND len(list_filter([student_id, year, semester], lambda c: regexp_full_match(c, '[+-]?([0-9]+\.?0*|\.0+)'))) = 3
),
counted AS (
    SELECT student_id, year, semester, file_id, file_name, uploaded_at, accepted, count(*) AS grade_rows
    FROM held JOIN judged USING (file_id)
    WHERE student_id <> 0 AND year <> 0 AND semester <> 0
    GROUP BY ALL
)
SELECT student_id, year, semester, file_id, file_name, grade_rows
FROM counted c
WHERE (student_id, year, semester) NOT IN (SELECT (student_id, year, semester) FROM counted WHERE accepted)
  AND (student_id, year, semester) NOT IN (SELECT (student_id, year, semester) FROM grades)
QUALIFY row_number() OVER (PARTITION BY student_id, year, semester ORDER BY uploaded_at DESC, file_id DESC) = 1
