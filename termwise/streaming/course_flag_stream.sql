-- Students registered (RE) in CAR 218 in 202130, with the first load time seen.
SELECT reg_pidm AS pidm, min(reg_loaded_ts) AS first_loaded
FROM registrations
WHERE reg_term_code = 202130 AND reg_crse_subj_code || ' ' || reg_crse_numb = 'CAR 218'
  AND reg_crse_status_code = 'RE'
GROUP BY 1
