-- Enrolled (pidm, term) not among that term's cohort members, NOT IN semantics.
SELECT DISTINCT e.enr_pidm AS pidm, e.enr_term_code AS termcode FROM enrollments e
WHERE e.enr_pidm NOT IN (SELECT hp3_pidm FROM cohort_members c WHERE c.hp3_term_code = e.enr_term_code)
