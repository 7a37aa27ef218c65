-- Contact columns with full name (NULL parts as empty) and five-character ZIP.
SELECT stu_pidm AS pidm, stu_id AS id, stu_first AS first, stu_last AS last,
       coalesce(stu_first, '') || ' ' || coalesce(stu_last, '') AS name,
       stu_email AS email, stu_city, substr(stu_zip, 1, 5) AS zipcode, stu_state
FROM students
