-- Courses holding at least 5% of their term's active registrations, repeats once.
WITH c AS (SELECT reg_term_code AS termcode, reg_crse_subj_code AS subject, reg_crse_numb AS number, count(*) AS n
           FROM (SELECT DISTINCT * FROM registrations) r WHERE reg_crse_status_code IN ('RE', 'RW') GROUP BY 1, 2, 3)
SELECT termcode, subject, number, share
FROM (SELECT *, n::DOUBLE / sum(n) OVER (PARTITION BY termcode) AS share FROM c) x
WHERE share >= 0.05
