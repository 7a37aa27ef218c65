-- Product-limit estimate of the share without a degree, per entry program and regular term since entry.
WITH e AS (SELECT enr_pidm AS pidm, min(enr_term_code) AS entry FROM enrollments GROUP BY 1 HAVING min(enr_term_code) <= 202130),
d AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS degree FROM degrees_awarded GROUP BY 1 HAVING min(deg_term_code) <= 202130),
s AS (SELECT e.pidm, entry, degree IS NOT NULL AS finished,
             (SELECT count(*) FROM term_calendar t WHERE t.term_code % 100 IN (10, 30, 90) AND t.term_code > entry
                                                     AND t.term_code <= coalesce(degree, 202130)) AS time
      FROM e LEFT JOIN d USING (pidm) WHERE degree IS NULL OR degree >= entry),
p AS (SELECT DISTINCT s.pidm, r.enr_program_code AS program, s.time, s.finished
      FROM s JOIN enrollments r ON r.enr_pidm = s.pidm AND r.enr_term_code = s.entry),
k AS (SELECT DISTINCT p.program, t.terms FROM p, range(0, 100) t(terms) WHERE t.terms <= p.time),
r AS (SELECT k.program, k.terms, count(*) FILTER (WHERE p.time >= k.terms) AS at_risk,
             count(*) FILTER (WHERE p.time = k.terms AND p.finished) AS degrees
      FROM k JOIN p ON p.program = k.program GROUP BY 1, 2)
SELECT program, terms, at_risk, degrees, product(1 - degrees / at_risk) OVER (PARTITION BY program ORDER BY terms) AS without_degree
FROM r
