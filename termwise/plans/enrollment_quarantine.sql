-- Quarantined enrollment rows with the first failing reason.
WITH t AS (
  SELECT e.*,
         CASE WHEN enr_pidm IS NULL OR enr_term_code IS NULL THEN 'null_key'
              WHEN enr_term_code NOT IN (SELECT term_code FROM term_calendar) THEN 'unknown_term'
              WHEN enr_pidm NOT IN (SELECT stu_pidm FROM students) THEN 'unknown_student' END AS pre
  FROM enrollments e),
r AS (SELECT *, row_number() OVER (PARTITION BY enr_pidm, enr_term_code, enr_term_desc, enr_category_code,
             enr_hours_bill, enr_nds_code, enr_level_code, enr_degree_code, enr_program_code, enr_program_desc,
             enr_major_desc, enr_campus_code, enr_advisor, enr_partnership_type, enr_college_code,
             enr_activity_ts) AS rn
      FROM t WHERE pre IS NULL)
SELECT enr_pidm, enr_term_code, enr_program_code, enr_activity_ts, pre AS reason FROM t WHERE pre IS NOT NULL
UNION ALL
SELECT enr_pidm, enr_term_code, enr_program_code, enr_activity_ts, 'repeated_row' FROM r WHERE rn > 1
