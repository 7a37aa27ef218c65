-- Applications for the current term or later.
SELECT dap_pidm AS pidm, dap_term_code AS termcode, dap_term_desc AS term_desc
FROM degree_applications
WHERE dap_term_code >= (SELECT max(term_code) FROM term_calendar WHERE term_start_date < DATE '2021-04-15')
