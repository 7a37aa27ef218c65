-- Persistence from each regular term to the next regular term (up to the current term).
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15'),
reg AS (SELECT term_code AS term, lead(term_code) OVER (ORDER BY term_code) AS next_term
        FROM term_calendar WHERE term_code % 100 IN (10, 30, 90)),
e AS (SELECT DISTINCT enr_pidm AS pidm, enr_term_code AS term FROM enrollments
      WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL),
d AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS dt FROM degrees_awarded GROUP BY 1)
SELECT r.term AS termcode, r.next_term, count(*) AS cohort,
       count(*) FILTER (WHERE n.pidm IS NOT NULL) AS persisted,
       count(*) FILTER (WHERE n.pidm IS NULL AND d.dt <= r.next_term) AS graduated,
       (count(*) FILTER (WHERE n.pidm IS NOT NULL))::DOUBLE / count(*) AS rate
FROM reg r JOIN e ON e.term = r.term
LEFT JOIN e n ON n.pidm = e.pidm AND n.term = r.next_term
LEFT JOIN d ON d.pidm = e.pidm, cur
WHERE r.next_term <= cur.cur
GROUP BY 1, 2
