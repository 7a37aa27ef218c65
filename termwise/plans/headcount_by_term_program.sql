-- Distinct students and billed hours per (term, program, campus, level), repeats once.
SELECT enr_term_code AS termcode, enr_program_code AS program, enr_campus_code AS campus,
       enr_level_code AS level, count(DISTINCT enr_pidm) AS students,
       CAST(sum(enr_hours_bill) AS DECIMAL(17, 2)) AS hours_billed
FROM (SELECT DISTINCT * FROM enrollments) e
GROUP BY 1, 2, 3, 4
