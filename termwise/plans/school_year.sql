-- Class standing per (pidm, termcode, level, raw partnership) of the report population.
WITH ay AS (SELECT term_code FROM term_calendar
       WHERE (term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%'))
          OR (term_acyr_code = 2020 AND term_desc LIKE 'Summer%')),
latest AS (SELECT e.* FROM enrollments e JOIN (SELECT enr_pidm, max(enr_term_code) AS mt FROM enrollments GROUP BY enr_pidm) m
             ON m.enr_pidm = e.enr_pidm AND m.mt = e.enr_term_code),
pop AS (SELECT enr_pidm AS pidm, enr_term_code AS termcode, enr_level_code AS deg_level, enr_partnership_type AS partnership,
               enr_campus_code AS campus, enr_program_code AS program
        FROM latest
        WHERE enr_pidm IN (SELECT stu_pidm FROM students)
          AND (enr_term_code IN (SELECT term_code FROM ay) OR enr_term_code >= 202060)),
ug AS (SELECT DISTINCT lgpa_pidm AS pidm, lgpa_overall_earned AS credits FROM gpa_lifetime WHERE lgpa_level_code = 'UG'),
cy AS (SELECT m.pidm, m.term_code, y.year_code
       FROM (SELECT DISTINCT hp3_pidm AS pidm, hp3_term_code AS term_code FROM cohort_members
             WHERE hp3_pidm IS NOT NULL) m
       LEFT JOIN (SELECT DISTINCT pidm, term_code, year_code FROM cohort_years) y
         ON y.pidm = m.pidm AND y.term_code = m.term_code)
SELECT DISTINCT pop.pidm, termcode, deg_level, partnership,
  CASE WHEN deg_level = 'GE' THEN 'Masters'
       WHEN partnership = 'Pathways' AND year_code = 'Y1' THEN 'Freshman'
       WHEN partnership = 'Pathways' AND year_code = 'Y2' THEN 'Sophomore'
       WHEN partnership = 'Pathways' AND year_code = 'Y3' THEN 'Junior'
       WHEN partnership = 'Pathways' AND year_code = 'Y4' THEN 'Senior'
       WHEN partnership = 'Pathways' AND year_code IN ('Y5', 'Y6', 'Y7+') THEN 'Continuing Senior'
       WHEN partnership <> 'Pathways' AND (credits IS NULL OR credits < 45) THEN 'Freshman'
       WHEN partnership <> 'Pathways' AND credits BETWEEN 45 AND 89.9 THEN 'Sophomore'
       WHEN partnership <> 'Pathways' AND credits BETWEEN 90 AND 134.9 THEN 'Junior'
       WHEN credits >= 135 THEN 'Senior' END AS school_year
FROM pop LEFT JOIN ug USING (pidm) LEFT JOIN cy ON cy.pidm = pop.pidm AND cy.term_code = pop.termcode
