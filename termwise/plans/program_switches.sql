-- Consecutive enrolled terms of a student whose sorted program sets differ.
WITH s AS (SELECT enr_pidm AS pidm, enr_term_code AS term,
                  list_sort(list_distinct(list(enr_program_code) FILTER (WHERE enr_program_code IS NOT NULL))) AS progs
           FROM enrollments WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL GROUP BY 1, 2),
s2 AS (SELECT pidm, term, coalesce(progs, []::VARCHAR[]) AS progs FROM s),
p AS (SELECT pidm, lag(term) OVER w AS from_term, term AS to_term, lag(progs) OVER w AS from_programs,
             progs AS to_programs FROM s2 WINDOW w AS (PARTITION BY pidm ORDER BY term))
SELECT * FROM p WHERE from_term IS NOT NULL AND from_programs <> to_programs
