-- Entry term, first degree term, terms enrolled up to it, and years.
WITH d AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS degree_term FROM degrees_awarded GROUP BY 1),
e AS (SELECT DISTINCT enr_pidm AS pidm, enr_term_code AS term FROM enrollments WHERE enr_term_code IS NOT NULL)
SELECT d.pidm, min(e.term) AS entry_term, d.degree_term,
       count(*) FILTER (WHERE e.term <= d.degree_term) AS terms_enrolled,
       CAST(d.degree_term // 100 - min(e.term) // 100 AS INTEGER) AS years
FROM d JOIN e ON e.pidm = d.pidm
GROUP BY d.pidm, d.degree_term
