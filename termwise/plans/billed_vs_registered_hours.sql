-- Billed against registered hours per enrolled student-term.
WITH b AS (SELECT enr_pidm AS pidm, enr_term_code AS termcode, CAST(sum(enr_hours_bill) AS DECIMAL(17, 2)) AS billed
           FROM (SELECT DISTINCT * FROM enrollments) e GROUP BY 1, 2),
r AS (SELECT reg_pidm AS pidm, reg_term_code AS termcode, sum(reg_credit_hr) AS registered
      FROM (SELECT DISTINCT * FROM registrations) g WHERE reg_crse_status_code IN ('RE', 'RW') GROUP BY 1, 2)
SELECT b.pidm, b.termcode, b.billed, CAST(coalesce(r.registered, 0) AS DECIMAL(15, 2)) AS registered,
       CAST(b.billed - coalesce(r.registered, 0) AS DECIMAL(18, 2)) AS difference
FROM b LEFT JOIN r ON r.pidm IS NOT DISTINCT FROM b.pidm AND r.termcode IS NOT DISTINCT FROM b.termcode
