-- Every term from the current term on, numbered by code.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15')
SELECT t.term_code, t.term_desc, t.term_fa_proc_yr,
       CAST((SELECT count(*) FROM term_calendar u, cur
             WHERE u.term_code >= cur.cur AND u.term_code <= t.term_code) AS INTEGER) AS counter
FROM term_calendar t, cur
WHERE t.term_code >= cur.cur
