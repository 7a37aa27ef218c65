-- Returns after missing two or more regular calendar terms.
WITH t AS (SELECT enr_pidm AS pidm, enr_term_code AS term, min(enr_category_code) AS category
           FROM enrollments WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL GROUP BY 1, 2),
p AS (SELECT pidm, lag(term) OVER (PARTITION BY pidm ORDER BY term) AS left_term, term AS return_term, category
      FROM t)
SELECT pidm, left_term, return_term,
       CAST((SELECT count(*) FROM term_calendar c WHERE c.term_code % 100 IN (10, 30, 90)
              AND c.term_code > p.left_term AND c.term_code < p.return_term) AS INTEGER) AS missed_terms,
       category
FROM p
WHERE left_term IS NOT NULL
  AND (SELECT count(*) FROM term_calendar c WHERE c.term_code % 100 IN (10, 30, 90)
        AND c.term_code > p.left_term AND c.term_code < p.return_term) >= 2
