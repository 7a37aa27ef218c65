-- Pairs of students sharing a trimmed, lower-cased email.
WITH k AS (SELECT DISTINCT stu_pidm AS pidm, lower(regexp_replace(stu_email, '^\s+|\s+$', '', 'g')) AS email
           FROM students)
SELECT a.pidm AS pidm_a, b.pidm AS pidm_b, a.email
FROM k a JOIN k b ON a.email = b.email AND a.pidm < b.pidm
WHERE a.email IS NOT NULL AND a.email <> ''
