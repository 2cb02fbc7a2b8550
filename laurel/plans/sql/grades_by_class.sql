-- Grade rows of the class on the first stored grade row, ignoring case and trailing spaces.
SELECT * FROM grades
WHERE upper(rtrim(class_code)) = (SELECT upper(rtrim(class_code)) FROM grades ORDER BY row_id LIMIT 1)
