-- Award-year degrees per (pidm, description), counted and numbered by pidm.
WITH ay AS (SELECT term_code FROM term_calendar
            WHERE (term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%'))
               OR (term_acyr_code = 2020 AND term_desc LIKE 'Summer%')),
g AS (SELECT deg_pidm AS pidm, deg_term_desc, count(*) AS grad_count FROM degrees_awarded
      WHERE deg_term_code IN (SELECT term_code FROM ay) GROUP BY deg_pidm, deg_term_desc)
SELECT pidm, deg_term_desc, grad_count,
       CAST(row_number() OVER (ORDER BY pidm, deg_term_desc) AS INTEGER) AS counter
FROM g
