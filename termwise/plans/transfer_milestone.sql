-- Milestones of current-term undergraduate bachelor students outside the cohort.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15'),
ug AS (SELECT DISTINCT lgpa_pidm AS pidm, lgpa_overall_earned AS credits FROM gpa_lifetime WHERE lgpa_level_code = 'UG'),
ms_rows AS (SELECT DISTINCT e.enr_pidm AS pidm,
                   CASE WHEN e.enr_category_code = 'New' THEN 'First term at university'
                        WHEN coalesce(u.credits, 0) + e.enr_hours_bill >= 180 THEN 'Graduating term at university'
                        ELSE 'Mid-Program at university' END AS milestone
            FROM enrollments e LEFT JOIN ug u ON u.pidm = e.enr_pidm, cur
            WHERE e.enr_term_code = cur.cur AND e.enr_level_code = 'UG' AND e.enr_nds_code = 'DS'
              AND e.enr_degree_code IN ('BA', 'BS')
              AND e.enr_pidm IN (SELECT stu_pidm FROM students)
              AND e.enr_pidm NOT IN (SELECT hp3_pidm FROM cohort_members, cur WHERE hp3_term_code = cur.cur))
SELECT pidm, milestone FROM ms_rows
