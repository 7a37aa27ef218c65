-- Latest DS undergraduate bachelor's term before cur.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15')
SELECT enr_pidm AS pidm, max(enr_term_code) AS termcode FROM enrollments, cur
WHERE enr_nds_code = 'DS' AND enr_level_code = 'UG' AND enr_degree_code IN ('BA', 'BS')
  AND enr_term_code < cur.cur
GROUP BY enr_pidm
