-- The grades table, row for row.
SELECT * FROM grades
