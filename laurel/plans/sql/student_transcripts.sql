-- Every student's entries, credit hours earned and subjects still to pass.
WITH entries AS (
    SELECT * EXCLUDE (row_id), min(row_id) AS row_id FROM grades WHERE student_id <> 0 GROUP BY ALL
),
passed AS (
    SELECT student_id, subject_id, max(credit_hours) AS hours FROM entries
    WHERE subject_id <> 0 AND upper(trim(outcome)) = 'APROVADO' GROUP BY ALL
),
still_open AS (
    SELECT student_id, list(DISTINCT subject_id ORDER BY subject_id) AS subjects
    FROM entries ANTI JOIN passed USING (student_id, subject_id) WHERE subject_id <> 0 GROUP BY ALL
)
SELECT e.student_id, arg_max(student_name, row_id) AS student_name,
       list({'year': year, 'semester': semester, 'course_id': course_id, 'subject_id': subject_id, 'subject_name': subject_name,
             'credit_hours': credit_hours, 'final_average': final_average, 'outcome': outcome}
            ORDER BY year, semester, subject_id, row_id) AS entries,
       CAST(coalesce((SELECT sum(hours) FROM passed p WHERE p.student_id = e.student_id), 0) AS BIGINT) AS hours_earned,
       coalesce((SELECT subjects FROM still_open o WHERE o.student_id = e.student_id), []) AS open_subjects
FROM entries e GROUP BY e.student_id
