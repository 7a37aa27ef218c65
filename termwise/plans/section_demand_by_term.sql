-- Seats, students, drops and withdrawals per section and term, repeats once.
SELECT reg_term_code AS termcode, reg_crn AS crn, reg_crse_subj_code AS subject, reg_crse_numb AS number,
       count(*) FILTER (WHERE reg_crse_status_code IN ('RE', 'RW')) AS seats,
       count(DISTINCT reg_pidm) FILTER (WHERE reg_crse_status_code IN ('RE', 'RW')) AS students,
       count(*) FILTER (WHERE reg_crse_status_code = 'DD') AS drops,
       count(*) FILTER (WHERE reg_crse_status_code = 'WD') AS withdrawals
FROM (SELECT DISTINCT * FROM registrations) r
GROUP BY 1, 2, 3, 4
