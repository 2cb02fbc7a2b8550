-- Every fault that gets an upload rejected: a missing sheet or header, an unreadable number, a text too long.
WITH faults(file_id, problem, header_name, row_number, cell) AS (
    SELECT file_id, 'no_sheet', NULL, NULL, NULL FROM sheet_files WHERE NOT list_contains(sheet_names, 'Notas')
    UNION ALL
    SELECT file_id, 'missing_header', h, NULL, NULL
    FROM sheet_files, unnest(['RM', 'Nome', 'Ano', 'Semestre', 'Turma', 'CodigoCurso', 'NomeCurso', 'CodigoDisciplina',
                              'Disciplina', 'CH', 'Nac1', 'PS1', 'Media1', 'Nac2', 'PS2', 'Media2', 'MediaParcial',
                              'NotaExame', 'MediaFinal', 'Resultado']) AS required(h)
    WHERE NOT list_contains(header, h)
    UNION ALL
    SELECT file_id, 'bad_number', 'RM', row_number, student_id FROM sheet_rows WHERE sheet_name = 'Notas' AND student_id <> 'NaN' AND NOT coalesce(regexp_full_match(student_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(try_cast(student_id AS DECIMAL(38, 6))) <= 2147483647, false)
    UNION ALL
    SELECT file_id, 'too_long', 'Nome', row_number, student_name FROM sheet_rows WHERE sheet_name = 'Notas' AND length(student_name) > 255
    UNION ALL
    SELECT file_id, 'bad_number', 'Ano', row_number, year FROM sheet_rows WHERE sheet_name = 'Notas' AND year <> 'NaN' AND NOT coalesce(regexp_full_match(year, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(try_cast(year AS DECIMAL(38, 6))) <= 2147483647, false)
    UNION ALL
    SELECT file_id, 'bad_number', 'Semestre', row_number, semester FROM sheet_rows WHERE sheet_name = 'Notas' AND semester <> 'NaN' AND NOT coalesce(regexp_full_match(semester, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(try_cast(semester AS DECIMAL(38, 6))) <= 2147483647, false)
    UNION ALL
    SELECT file_id, 'too_long', 'Turma', row_number, class_code FROM sheet_rows WHERE sheet_name = 'Notas' AND length(class_code) > 10
    UNION ALL
    SELECT file_id, 'bad_number', 'CodigoCurso', row_number, course_id FROM sheet_rows WHERE sheet_name = 'Notas' AND course_id <> 'NaN' AND NOT coalesce(regexp_full_match(course_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(try_cast(course_id AS DECIMAL(38, 6))) <= 2147483647, false)
    UNION ALL
    SELECT file_id, 'too_long', 'NomeCurso', row_number, course_name FROM sheet_rows WHERE sheet_name = 'Notas' AND length(course_name) > 255
    UNION ALL
    SELECT file_id, 'bad_number', 'CodigoDisciplina', row_number, subject_id FROM sheet_rows WHERE sheet_name = 'Notas' AND subject_id <> 'NaN' AND NOT coalesce(regexp_full_match(subject_id, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(try_cast(subject_id AS DECIMAL(38, 6))) <= 2147483647, false)
    UNION ALL
    SELECT file_id, 'too_long', 'Disciplina', row_number, subject_name FROM sheet_rows WHERE sheet_name = 'Notas' AND length(subject_name) > 255
    UNION ALL
    SELECT file_id, 'bad_number', 'CH', row_number, credit_hours FROM sheet_rows WHERE sheet_name = 'Notas' AND credit_hours <> 'NaN' AND NOT coalesce(regexp_full_match(credit_hours, '[+-]?([0-9]+\.?0*|\.0+)') AND abs(try_cast(credit_hours AS DECIMAL(38, 6))) <= 2147483647, false)
    UNION ALL
    SELECT file_id, 'bad_number', 'Nac1', row_number, nac_1 FROM sheet_rows WHERE sheet_name = 'Notas' AND nac_1 <> 'NaN' AND NOT coalesce(regexp_full_match(nac_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'PS1', row_number, ps_1 FROM sheet_rows WHERE sheet_name = 'Notas' AND ps_1 <> 'NaN' AND NOT coalesce(regexp_full_match(ps_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'Media1', row_number, average_1 FROM sheet_rows WHERE sheet_name = 'Notas' AND average_1 <> 'NaN' AND NOT coalesce(regexp_full_match(average_1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'Nac2', row_number, nac_2 FROM sheet_rows WHERE sheet_name = 'Notas' AND nac_2 <> 'NaN' AND NOT coalesce(regexp_full_match(nac_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'PS2', row_number, ps_2 FROM sheet_rows WHERE sheet_name = 'Notas' AND ps_2 <> 'NaN' AND NOT coalesce(regexp_full_match(ps_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'Media2', row_number, average_2 FROM sheet_rows WHERE sheet_name = 'Notas' AND average_2 <> 'NaN' AND NOT coalesce(regexp_full_match(average_2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'MediaParcial', row_number, partial_average FROM sheet_rows WHERE sheet_name = 'Notas' AND partial_average <> 'NaN' AND NOT coalesce(regexp_full_match(partial_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'NotaExame', row_number, exam_score FROM sheet_rows WHERE sheet_name = 'Notas' AND exam_score <> 'NaN' AND NOT coalesce(regexp_full_match(exam_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'bad_number', 'MediaFinal', row_number, final_average FROM sheet_rows WHERE sheet_name = 'Notas' AND final_average <> 'NaN' AND NOT coalesce(regexp_full_match(final_average, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
    UNION ALL
    SELECT file_id, 'too_long', 'Resultado', row_number, outcome FROM sheet_rows WHERE sheet_name = 'Notas' AND length(outcome) > 30
)
SELECT file_id, file_name, problem, header_name, CAST(row_number AS INTEGER) AS row_number, cell
FROM faults JOIN sheet_files USING (file_id)
