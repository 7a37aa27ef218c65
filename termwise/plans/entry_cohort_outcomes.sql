-- Outcomes of each entering cohort.
WITH s AS (SELECT enr_pidm AS pidm, min(enr_term_code) AS entry_term,
                  bool_or(enr_term_code = 202130) AS now
           FROM enrollments WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL GROUP BY 1),
d AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS dt FROM degrees_awarded GROUP BY 1)
SELECT entry_term, count(*) AS students,
       count(*) FILTER (WHERE dt <= entry_term + 400) AS graduated_4yr,
       count(*) FILTER (WHERE dt IS NOT NULL) AS graduated,
       count(*) FILTER (WHERE dt IS NULL AND now) AS enrolled_now,
       count(*) FILTER (WHERE dt IS NULL AND NOT now) AS gone
FROM s LEFT JOIN d USING (pidm)
GROUP BY 1
