-- Billed hours of every current-term enrollment row.
SELECT enr_pidm AS pidm, enr_program_code AS program, enr_hours_bill AS hours_bill
FROM enrollments
WHERE enr_term_code = (SELECT max(term_code) FROM term_calendar WHERE term_start_date < DATE '2021-04-15')
