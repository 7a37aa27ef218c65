-- Quarantined registration rows with the first failing reason.
WITH t AS (
  SELECT g.*,
         CASE WHEN reg_pidm IS NULL OR reg_term_code IS NULL THEN 'null_key'
              WHEN reg_term_code NOT IN (SELECT term_code FROM term_calendar) THEN 'unknown_term'
              WHEN reg_pidm NOT IN (SELECT stu_pidm FROM students) THEN 'unknown_student'
              WHEN reg_crse_status_code IS NULL THEN 'null_status' END AS pre
  FROM registrations g),
r AS (SELECT *, row_number() OVER (PARTITION BY reg_pidm, reg_term_code, reg_crn, reg_crse_subj_code,
             reg_crse_numb, reg_crse_status_code, reg_credit_hr, reg_grade_code, reg_activity_ts,
             reg_loaded_ts) AS rn
      FROM t WHERE pre IS NULL)
SELECT reg_pidm, reg_term_code, reg_crn, reg_loaded_ts, pre AS reason FROM t WHERE pre IS NOT NULL
UNION ALL
SELECT reg_pidm, reg_term_code, reg_crn, reg_loaded_ts, 'repeated_row' FROM r WHERE rn > 1
