-- Current-term enrollments whose prior UG cumulative credits plus billed hours reach 180.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15'),
rec AS (SELECT tgpa_pidm AS pidm, max(tgpa_term_code) AS max_term FROM gpa_terms, cur
        WHERE tgpa_level_code = 'UG' AND tgpa_term_code < cur.cur GROUP BY tgpa_pidm),
prior AS (SELECT DISTINCT r.pidm, r.max_term, g.tgpa_cumulative_hrs_earned AS cum
          FROM rec r JOIN gpa_terms g ON g.tgpa_pidm = r.pidm AND g.tgpa_term_code = r.max_term
                                     AND g.tgpa_level_code = 'UG')
SELECT p.pidm, p.max_term, CAST(coalesce(p.cum, 0) + e.enr_hours_bill AS DECIMAL(8, 2)) AS estimated_credits,
       e.enr_term_desc AS estimated_term
FROM prior p JOIN enrollments e ON e.enr_pidm = p.pidm, cur
WHERE e.enr_term_code = cur.cur AND coalesce(p.cum, 0) + e.enr_hours_bill >= 180
