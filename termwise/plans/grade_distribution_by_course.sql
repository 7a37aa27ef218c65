-- Graded rows per course and grade, and the grade's share within the course.
WITH g AS (SELECT reg_crse_subj_code AS subject, reg_crse_numb AS number, reg_grade_code AS grade, count(*) AS graded
           FROM (SELECT DISTINCT * FROM registrations) r WHERE reg_grade_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT subject, number, grade, graded, graded::DOUBLE / sum(graded) OVER (PARTITION BY subject, number) AS share
FROM g
