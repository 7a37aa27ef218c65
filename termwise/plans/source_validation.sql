-- Violations per (table, rule) with each table's row count.
SELECT 'term_calendar' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE term_code IS NULL) AS violations, count(*) AS rows FROM term_calendar
UNION ALL
SELECT 'term_calendar', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM term_calendar) d), count(*) FROM term_calendar
UNION ALL
SELECT 'term_calendar', 'unknown_term', count(*) FILTER (WHERE term_code IS NOT NULL AND term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM term_calendar
UNION ALL
SELECT 'students' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE stu_pidm IS NULL) AS violations, count(*) AS rows FROM students
UNION ALL
SELECT 'students', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM students) d), count(*) FROM students
UNION ALL
SELECT 'enrollments' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE enr_pidm IS NULL OR enr_term_code IS NULL) AS violations, count(*) AS rows FROM enrollments
UNION ALL
SELECT 'enrollments', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments) d), count(*) FROM enrollments
UNION ALL
SELECT 'enrollments', 'unknown_term', count(*) FILTER (WHERE enr_term_code IS NOT NULL AND enr_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM enrollments
UNION ALL
SELECT 'enrollments', 'orphan_student', count(*) FILTER (WHERE enr_pidm IS NOT NULL AND enr_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM enrollments
UNION ALL
SELECT 'gpa_lifetime' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE lgpa_pidm IS NULL OR lgpa_level_code IS NULL) AS violations, count(*) AS rows FROM gpa_lifetime
UNION ALL
SELECT 'gpa_lifetime', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gpa_lifetime) d), count(*) FROM gpa_lifetime
UNION ALL
SELECT 'gpa_lifetime', 'orphan_student', count(*) FILTER (WHERE lgpa_pidm IS NOT NULL AND lgpa_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM gpa_lifetime
UNION ALL
SELECT 'gpa_terms' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE tgpa_pidm IS NULL OR tgpa_term_code IS NULL) AS violations, count(*) AS rows FROM gpa_terms
UNION ALL
SELECT 'gpa_terms', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gpa_terms) d), count(*) FROM gpa_terms
UNION ALL
SELECT 'gpa_terms', 'unknown_term', count(*) FILTER (WHERE tgpa_term_code IS NOT NULL AND tgpa_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM gpa_terms
UNION ALL
SELECT 'gpa_terms', 'orphan_student', count(*) FILTER (WHERE tgpa_pidm IS NOT NULL AND tgpa_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM gpa_terms
UNION ALL
SELECT 'cohort_members' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE hp3_pidm IS NULL OR hp3_term_code IS NULL) AS violations, count(*) AS rows FROM cohort_members
UNION ALL
SELECT 'cohort_members', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort_members) d), count(*) FROM cohort_members
UNION ALL
SELECT 'cohort_members', 'unknown_term', count(*) FILTER (WHERE hp3_term_code IS NOT NULL AND hp3_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM cohort_members
UNION ALL
SELECT 'cohort_members', 'orphan_student', count(*) FILTER (WHERE hp3_pidm IS NOT NULL AND hp3_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM cohort_members
UNION ALL
SELECT 'cohort_years' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE pidm IS NULL OR term_code IS NULL) AS violations, count(*) AS rows FROM cohort_years
UNION ALL
SELECT 'cohort_years', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort_years) d), count(*) FROM cohort_years
UNION ALL
SELECT 'cohort_years', 'unknown_term', count(*) FILTER (WHERE term_code IS NOT NULL AND term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM cohort_years
UNION ALL
SELECT 'cohort_years', 'orphan_student', count(*) FILTER (WHERE pidm IS NOT NULL AND pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM cohort_years
UNION ALL
SELECT 'degree_applications' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE dap_pidm IS NULL OR dap_term_code IS NULL) AS violations, count(*) AS rows FROM degree_applications
UNION ALL
SELECT 'degree_applications', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM degree_applications) d), count(*) FROM degree_applications
UNION ALL
SELECT 'degree_applications', 'unknown_term', count(*) FILTER (WHERE dap_term_code IS NOT NULL AND dap_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM degree_applications
UNION ALL
SELECT 'degree_applications', 'orphan_student', count(*) FILTER (WHERE dap_pidm IS NOT NULL AND dap_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM degree_applications
UNION ALL
SELECT 'degrees_awarded' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE deg_pidm IS NULL OR deg_term_code IS NULL) AS violations, count(*) AS rows FROM degrees_awarded
UNION ALL
SELECT 'degrees_awarded', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM degrees_awarded) d), count(*) FROM degrees_awarded
UNION ALL
SELECT 'degrees_awarded', 'unknown_term', count(*) FILTER (WHERE deg_term_code IS NOT NULL AND deg_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM degrees_awarded
UNION ALL
SELECT 'degrees_awarded', 'orphan_student', count(*) FILTER (WHERE deg_pidm IS NOT NULL AND deg_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM degrees_awarded
UNION ALL
SELECT 'registrations' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE reg_pidm IS NULL OR reg_term_code IS NULL) AS violations, count(*) AS rows FROM registrations
UNION ALL
SELECT 'registrations', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations) d), count(*) FROM registrations
UNION ALL
SELECT 'registrations', 'unknown_term', count(*) FILTER (WHERE reg_term_code IS NOT NULL AND reg_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM registrations
UNION ALL
SELECT 'registrations', 'orphan_student', count(*) FILTER (WHERE reg_pidm IS NOT NULL AND reg_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM registrations
UNION ALL
SELECT 'enrollment_updates' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE upd_id IS NULL) AS violations, count(*) AS rows FROM enrollment_updates
UNION ALL
SELECT 'enrollment_updates', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollment_updates) d), count(*) FROM enrollment_updates
UNION ALL
SELECT 'enrollment_updates', 'unknown_term', count(*) FILTER (WHERE enr_term_code IS NOT NULL AND enr_term_code NOT IN (SELECT term_code FROM term_calendar WHERE term_code IS NOT NULL)), count(*) FROM enrollment_updates
UNION ALL
SELECT 'enrollment_updates', 'orphan_student', count(*) FILTER (WHERE enr_pidm IS NOT NULL AND enr_pidm NOT IN (SELECT stu_pidm FROM students WHERE stu_pidm IS NOT NULL)), count(*) FROM enrollment_updates
