-- Per upload: whether it can be loaded and which headers, numbers or texts break the rules.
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
)
SELECT file_id, file_name, has_grade_sheet, missing_headers, extra_headers, grade_rows, bad_number_cells,
       overlong_cells,
       has_grade_sheet AND len(missing_headers) = 0 AND bad_number_cells = 0 AND overlong_cells = 0 AS accepted
FROM checks
