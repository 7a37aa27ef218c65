-- Co-enrollment counts of course pairs within one student-term.
WITH t AS (SELECT DISTINCT reg_pidm AS pidm, reg_term_code AS term, reg_crse_subj_code || ' ' || reg_crse_numb AS course
           FROM registrations WHERE reg_crse_status_code IN ('RE', 'RW'))
SELECT a.course AS course_a, b.course AS course_b, count(*) AS student_terms
FROM t a JOIN t b ON a.pidm = b.pidm AND a.term = b.term AND a.course < b.course
GROUP BY 1, 2
