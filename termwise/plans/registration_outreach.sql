-- Current students who neither finish nor are enrolled for a later term.
SELECT DISTINCT e.enr_pidm AS pidm, c.name, c.email, e.enr_program_code AS program, e.enr_campus_code AS campus, e.enr_advisor AS coach
FROM enrollments e LEFT JOIN ({student_contact}) c ON c.pidm = e.enr_pidm
WHERE e.enr_term_code = 202130
  AND NOT EXISTS (SELECT 1 FROM enrollments l WHERE l.enr_pidm = e.enr_pidm AND l.enr_term_code > 202130)
  AND NOT EXISTS (SELECT 1 FROM degrees_awarded d WHERE d.deg_pidm = e.enr_pidm AND d.deg_term_code >= 202130)
  AND NOT EXISTS (SELECT 1 FROM degree_applications a WHERE a.dap_pidm = e.enr_pidm AND a.dap_term_code = 202130)
