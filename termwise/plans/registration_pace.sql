-- Registrations of each term by day from its start, against the year before.
WITH r AS (SELECT reg_term_code AS t, CAST(reg_activity_ts AS DATE) - term_start_date AS day, reg_pidm
           FROM (SELECT DISTINCT * FROM registrations) x JOIN term_calendar c ON c.term_code = x.reg_term_code
           WHERE reg_crse_status_code IN ('RE', 'RW')),
d AS (SELECT t, day, count(*) AS n FROM r GROUP BY 1, 2),
f AS (SELECT t, reg_pidm, min(day) AS day FROM r GROUP BY 1, 2)
SELECT t AS termcode, day, (SELECT count(*) FROM f WHERE f.t = d.t AND f.day <= d.day) AS students,
       (SELECT sum(e.n) FROM d e WHERE e.t = d.t AND e.day <= d.day) AS seats,
       CASE WHEN d.t - 100 IN (SELECT t FROM r) THEN (SELECT count(*) FROM f WHERE f.t = d.t - 100 AND f.day <= d.day) END AS students_year_ago
FROM d
