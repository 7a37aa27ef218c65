-- Registered student-terms without an enrollment row.
SELECT reg_pidm AS pidm, reg_term_code AS termcode, count(*) AS n_registrations,
       count(*) FILTER (WHERE reg_crse_status_code IN ('RE', 'RW')) AS n_active
FROM registrations r
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.enr_pidm = r.reg_pidm AND e.enr_term_code = r.reg_term_code)
GROUP BY 1, 2
