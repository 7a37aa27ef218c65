-- Students without ids, in groups of at least ten by entry year, level and home area.
WITH e AS (SELECT enr_pidm AS pidm, min(enr_term_code) AS entry, count(DISTINCT enr_term_code) AS terms FROM enrollments GROUP BY 1),
s AS (SELECT e.pidm, e.entry // 100 AS entry_year, (SELECT min(enr_level_code) FROM enrollments r WHERE r.enr_pidm = e.pidm AND r.enr_term_code = e.entry) AS level,
             c.state, substr(c.zip5, 1, 3) AS zip3, e.terms, e.pidm IN (SELECT deg_pidm FROM degrees_awarded) AS degree
      FROM e LEFT JOIN ({student_contact_standardized}) c ON c.pidm = e.pidm),
a AS (SELECT *, count(*) OVER (PARTITION BY entry_year, level, state, zip3) AS n FROM s),
b AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY entry_year, level, state) AS n FROM a WHERE n < 10),
c AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY entry_year, level) AS n FROM b WHERE n < 10)
SELECT entry_year, level, state, zip3, terms, degree FROM a WHERE n >= 10
UNION ALL SELECT entry_year, level, state, NULL, terms, degree FROM b WHERE n >= 10
UNION ALL SELECT entry_year, level, NULL, NULL, terms, degree FROM c WHERE n >= 10
