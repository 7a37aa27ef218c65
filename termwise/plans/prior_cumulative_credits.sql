-- UG cumulative credits at each enrolled term's latest earlier term-GPA row.
WITH e AS (SELECT DISTINCT enr_pidm AS pidm, enr_term_code AS termcode FROM enrollments),
g AS (SELECT tgpa_pidm AS pidm, tgpa_term_code AS t, max(tgpa_cumulative_hrs_earned) AS c
      FROM gpa_terms WHERE tgpa_level_code = 'UG' GROUP BY tgpa_pidm, tgpa_term_code),
p AS (SELECT e.pidm, e.termcode, (SELECT max(g.t) FROM g WHERE g.pidm = e.pidm AND g.t < e.termcode) AS prior_term
      FROM e)
SELECT p.pidm, p.termcode, p.prior_term, g.c AS prior_credits
FROM p LEFT JOIN g ON g.pidm = p.pidm AND g.t = p.prior_term
