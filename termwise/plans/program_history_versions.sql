-- Runs of consecutive enrolled terms with an unchanged set of (program, campus, partnership, coach).
WITH t AS (
  SELECT enr_pidm AS pidm, enr_term_code AS term,
         list_sort(list_distinct(list({'program': enr_program_code, 'campus': enr_campus_code,
                                       'partnership': enr_partnership_type, 'coach': enr_advisor}))) AS s
  FROM enrollments WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY pidm ORDER BY term) THEN 0 ELSE 1 END AS new_run,
             max(term) OVER (PARTITION BY pidm) AS last_term FROM t),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY pidm ORDER BY term) AS run FROM f),
runs AS (SELECT pidm, run, min(term) AS valid_from, max(term) AS valid_to, any_value(s) AS s, max(last_term) AS last_term
         FROM r GROUP BY 1, 2)
SELECT pidm, valid_from, valid_to, u.x.program AS program, u.x.campus AS campus, u.x.partnership AS partnership,
       u.x.coach AS coach, valid_to = last_term AS is_current
FROM runs, (SELECT unnest(s) AS x) u
