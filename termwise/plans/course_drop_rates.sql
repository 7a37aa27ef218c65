-- Dropped and withdrawn shares per course over all terms.
SELECT reg_crse_subj_code AS subject, reg_crse_numb AS number, count(*) AS registrations,
       count(*) FILTER (WHERE reg_crse_status_code = 'DD') AS dropped,
       count(*) FILTER (WHERE reg_crse_status_code = 'WD') AS withdrawn,
       (count(*) FILTER (WHERE reg_crse_status_code IN ('DD', 'WD')))::DOUBLE / count(*) AS drop_rate
FROM (SELECT DISTINCT * FROM registrations) r
WHERE reg_crse_status_code IS NOT NULL
GROUP BY 1, 2
