-- Facts per student and enrolled term.
WITH t AS (SELECT enr_pidm AS pidm, enr_term_code AS termcode, count(DISTINCT enr_program_code) AS programs FROM enrollments GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER w AS term_number, lead(termcode) OVER w AS next_term FROM t WINDOW w AS (PARTITION BY pidm ORDER BY termcode)),
r AS (SELECT reg_pidm AS pidm, reg_term_code AS termcode,
             count(DISTINCT {'s': reg_crse_subj_code, 'n': reg_crse_numb}) FILTER (WHERE reg_crse_status_code IN ('RE', 'RW')) AS courses,
             count(*) FILTER (WHERE reg_crse_status_code IN ('DD', 'WD')) AS drops
      FROM (SELECT DISTINCT * FROM registrations) x GROUP BY 1, 2),
g AS (SELECT tgpa_pidm AS pidm, tgpa_term_code AS termcode, max(tgpa_term_gpa) FILTER (WHERE tgpa_level_code = 'UG') AS ug,
             max(tgpa_term_gpa) FILTER (WHERE tgpa_level_code = 'GR') AS gr FROM gpa_terms GROUP BY 1, 2)
SELECT n.pidm, n.termcode, n.term_number, n.next_term, n.programs, h.billed, h.registered, coalesce(r.courses, 0) AS courses,
       coalesce(r.drops, 0) AS drops, p.prior_credits, g.ug AS ug_term_gpa, g.gr AS gr_term_gpa,
       EXISTS (SELECT 1 FROM cohort_members m WHERE m.hp3_pidm = n.pidm AND m.hp3_term_code = n.termcode) AS in_cohort,
       EXISTS (SELECT 1 FROM degrees_awarded d WHERE d.deg_pidm = n.pidm AND d.deg_term_code = n.termcode) AS degree
FROM n JOIN ({billed_vs_registered_hours}) h USING (pidm, termcode) JOIN ({prior_cumulative_credits}) p USING (pidm, termcode)
LEFT JOIN r USING (pidm, termcode) LEFT JOIN g USING (pidm, termcode)
