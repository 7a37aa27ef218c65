-- Students whose single-value lookups would find several values.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15')
SELECT deg_pidm AS pidm, 'degree_terms' AS conflict, count(DISTINCT deg_term_desc) AS n
FROM degrees_awarded GROUP BY deg_pidm HAVING count(DISTINCT deg_term_desc) >= 2
UNION ALL
SELECT dap_pidm, 'open_applications', count(*) FROM degree_applications, cur
WHERE dap_term_code >= cur.cur GROUP BY dap_pidm HAVING count(*) >= 2
UNION ALL
SELECT enr_pidm, 'current_enrollments', count(*) FROM enrollments, cur
WHERE enr_term_code = cur.cur GROUP BY enr_pidm HAVING count(*) >= 2
