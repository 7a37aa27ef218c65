-- Distinct attribute rows at each student's highest enrolled term.
WITH mx AS (SELECT enr_pidm, max(enr_term_code) AS mt FROM enrollments GROUP BY enr_pidm)
SELECT DISTINCT e.enr_pidm AS pidm, e.enr_term_code AS termcode, e.enr_program_code AS program,
       e.enr_program_desc AS prog_desc, e.enr_major_desc AS major, e.enr_campus_code AS campus,
       e.enr_advisor AS coach, e.enr_partnership_type AS partnership, e.enr_level_code AS deg_level,
       e.enr_college_code AS college
FROM enrollments e JOIN mx ON e.enr_pidm = mx.enr_pidm AND e.enr_term_code = mx.mt
