-- Cohort year code of each cohort member per term.
SELECT m.pidm, m.term_code, y.year_code
FROM (SELECT DISTINCT hp3_pidm AS pidm, hp3_term_code AS term_code FROM cohort_members
      WHERE hp3_pidm IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT pidm, term_code, year_code FROM cohort_years) y
  ON y.pidm = m.pidm AND y.term_code = m.term_code
