-- Student-terms held by two or more enrollment rows.
SELECT k.pidm, k.termcode, k.n_rows, d.n_distinct, k.n_programs FROM
 (SELECT enr_pidm AS pidm, enr_term_code AS termcode, count(*) AS n_rows,
         count(DISTINCT enr_program_code) AS n_programs
  FROM enrollments GROUP BY 1, 2 HAVING count(*) >= 2) k
JOIN (SELECT enr_pidm AS pidm, enr_term_code AS termcode, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM enrollments) x GROUP BY 1, 2) d
  ON d.pidm IS NOT DISTINCT FROM k.pidm AND d.termcode IS NOT DISTINCT FROM k.termcode
