-- File names uploaded more than once, in time order, and whether all uploads carry the same rows.
WITH names AS (
    SELECT file_name, count(*) AS uploads, list(file_id ORDER BY uploaded_at, file_id) AS file_ids
    FROM sheet_files GROUP BY file_name HAVING count(*) >= 2
),
per_upload AS (
    SELECT f.file_name, r.file_id, r.sheet_name, r.row_number, r.student_id, r.student_name, r.year, r.semester,
           r.class_code, r.course_id, r.course_name, r.subject_id, r.subject_name, r.credit_hours, r.nac_1, r.ps_1,
           r.average_1, r.nac_2, r.ps_2, r.average_2, r.partial_average, r.exam_score, r.final_average, r.outcome,
           count(*) AS n
    FROM sheet_rows r JOIN sheet_files f USING (file_id)
    WHERE f.file_name IN (SELECT file_name FROM names)
    GROUP BY ALL
),
per_row AS (
    SELECT file_name, count(*) AS holders, min(n) AS least, max(n) AS most
    FROM per_upload
    GROUP BY file_name, sheet_name, row_number, student_id, student_name, year, semester, class_code, course_id,
             course_name, subject_id, subject_name, credit_hours, nac_1, ps_1, average_1, nac_2, ps_2, average_2,
             partial_average, exam_score, final_average, outcome
),
agreement AS (
    SELECT p.file_name, bool_and(p.holders = n.uploads AND p.least = p.most) AS same
    FROM per_row p JOIN names n USING (file_name) GROUP BY p.file_name
)
SELECT n.file_name, n.uploads, n.file_ids, coalesce(v.same, true) AS same_rows
FROM names n LEFT JOIN agreement v USING (file_name)
