-- Days from the end of term to the arrival of its workbooks, per course.
WITH whole AS (
    SELECT file_id, try_cast(year AS DECIMAL(38, 6)) AS year, try_cast(semester AS DECIMAL(38, 6)) AS semester,
           try_cast(course_id AS DECIMAL(38, 6)) AS course_id
    FROM sheet_rows
    WHERE sheet_name = 'Notas' AND regexp_full_match(concat_ws(' ', coalesce(year, '-'), coalesce(semester, '-'), coalesce(course_id, '-')),
                                                     '([+-]?([0-9]+\.?0*|\.0+)( |$)){3}')
),
arrivals AS (
    SELECT file_name, year, semester, course_id, min(uploaded_at) AS arrived
    FROM whole JOIN sheet_files USING (file_id) GROUP BY ALL
),
late AS (
    SELECT file_name, year, semester, course_id, CAST(arrived AS DATE) - ends_on AS days
    FROM arrivals JOIN (SELECT DISTINCT * FROM term_calendar) USING (year, semester)
)
SELECT CAST(year AS INTEGER) AS year, CAST(semester AS INTEGER) AS semester, CAST(course_id AS INTEGER) AS course_id,
       count(*) AS workbooks, CAST(median(days) AS DOUBLE) AS median_days, CAST(max(days) AS INTEGER) AS worst_days,
       arg_max(file_name, (days, -place)) AS worst_file
FROM (SELECT *, row_number() OVER (ORDER BY file_name) AS place FROM late)
GROUP BY ALL
