-- Uploads and grade rows per UTC upload day and course.
WITH rows AS (
    SELECT r.file_id,
           CASE WHEN regexp_full_match(r.course_id, '[+-]?([0-9]+\.?0*|\.0+)')
                     AND abs(TRY_CAST(r.course_id AS DECIMAL(38, 6))) <= 2147483647
                THEN CAST(TRY_CAST(r.course_id AS DECIMAL(38, 6)) AS INTEGER) END AS course_id
    FROM sheet_rows r WHERE r.sheet_name = 'Notas'
)
SELECT CAST(timezone('UTC', f.uploaded_at) AS DATE) AS upload_day, r.course_id,
       count(DISTINCT r.file_id) AS uploads, count(*) AS grade_rows
FROM rows r JOIN sheet_files f USING (file_id)
GROUP BY 1, 2
