-- Enrollments after applying the change feed in change order.
WITH ch AS (SELECT DISTINCT upd_id, upd_ts, upper(upd_op) AS op, enr_pidm, enr_term_code, enr_program_code,
                   enr_level_code, enr_hours_bill, enr_campus_code, enr_partnership_type
            FROM enrollment_updates WHERE upper(upd_op) IN ('U', 'D')),
lst AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY enr_pidm, enr_term_code, enr_program_code
                                                    ORDER BY upd_id DESC) = 1),
anyd AS (SELECT enr_pidm, enr_term_code, enr_program_code, bool_or(op = 'D') AS any_d FROM ch GROUP BY 1, 2, 3),
cur AS (SELECT * FROM enrollments
        QUALIFY row_number() OVER (PARTITION BY enr_pidm, enr_term_code, enr_program_code
                                   ORDER BY enr_activity_ts DESC NULLS LAST, enr_term_desc DESC NULLS LAST,
                                            enr_category_code DESC NULLS LAST, enr_nds_code DESC NULLS LAST,
                                            enr_degree_code DESC NULLS LAST, enr_program_desc DESC NULLS LAST,
                                            enr_major_desc DESC NULLS LAST, enr_advisor DESC NULLS LAST,
                                            enr_college_code DESC NULLS LAST) = 1)
SELECT e.* FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.enr_pidm = e.enr_pidm AND ch.enr_term_code = e.enr_term_code
                                     AND ch.enr_program_code = e.enr_program_code)
UNION ALL
SELECT l.enr_pidm, l.enr_term_code,
       CASE WHEN NOT a.any_d THEN c.enr_term_desc END, CASE WHEN NOT a.any_d THEN c.enr_category_code END,
       l.enr_hours_bill,
       CASE WHEN NOT a.any_d THEN c.enr_nds_code END, l.enr_level_code,
       CASE WHEN NOT a.any_d THEN c.enr_degree_code END, l.enr_program_code,
       CASE WHEN NOT a.any_d THEN c.enr_program_desc END, CASE WHEN NOT a.any_d THEN c.enr_major_desc END,
       l.enr_campus_code, CASE WHEN NOT a.any_d THEN c.enr_advisor END, l.enr_partnership_type,
       CASE WHEN NOT a.any_d THEN c.enr_college_code END, l.upd_ts
FROM lst l JOIN anyd a USING (enr_pidm, enr_term_code, enr_program_code)
LEFT JOIN cur c ON c.enr_pidm = l.enr_pidm AND c.enr_term_code = l.enr_term_code
               AND c.enr_program_code = l.enr_program_code
WHERE l.op = 'U'
