-- Undergraduate credits and band per (pidm, latest level) of all students.
WITH latest AS (SELECT e.* FROM enrollments e JOIN (SELECT enr_pidm, max(enr_term_code) AS mt FROM enrollments GROUP BY enr_pidm) m
             ON m.enr_pidm = e.enr_pidm AND m.mt = e.enr_term_code),
ug AS (SELECT DISTINCT lgpa_pidm AS pidm, lgpa_overall_earned AS credits FROM gpa_lifetime WHERE lgpa_level_code = 'UG')
SELECT DISTINCT r.enr_pidm AS pidm, r.enr_level_code AS deg_level,
  CASE WHEN r.enr_level_code = 'UG' THEN CAST(coalesce(u.credits, 0) AS DECIMAL(7, 2)) END AS credits,
  CASE WHEN r.enr_level_code = 'UG' THEN
    CASE WHEN coalesce(u.credits, 0) BETWEEN 0 AND 44.9 THEN '< 45'
         WHEN coalesce(u.credits, 0) BETWEEN 45 AND 89.9 THEN '45 - 89.9'
         WHEN coalesce(u.credits, 0) BETWEEN 90 AND 134.9 THEN '90 - 134.9'
         WHEN coalesce(u.credits, 0) >= 135 THEN '>= 135' END
  END AS credit_band
FROM latest r LEFT JOIN ug u ON u.pidm = r.enr_pidm
