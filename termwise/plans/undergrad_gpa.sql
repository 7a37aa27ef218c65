-- Undergraduate lifetime credits and GPA truncated to two decimals.
SELECT lgpa_pidm AS pidm, lgpa_overall_earned AS credits,
       CAST(trunc(lgpa_overall_gpa * 100) / 100 AS DECIMAL(9, 2)) AS gpa
FROM gpa_lifetime WHERE lgpa_level_code = 'UG'
