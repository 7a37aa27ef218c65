-- Graduation outlook per (pidm, raw partnership) of the report population.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15'),
ay AS (SELECT term_code FROM term_calendar
       WHERE (term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%'))
          OR (term_acyr_code = 2020 AND term_desc LIKE 'Summer%')),
mx AS (SELECT enr_pidm, max(enr_term_code) AS mt FROM enrollments GROUP BY enr_pidm),
recent AS (SELECT DISTINCT e.enr_pidm AS pidm, e.enr_term_code AS termcode, e.enr_program_code AS program,
                  e.enr_program_desc AS prog_desc, e.enr_major_desc AS major, e.enr_campus_code AS campus,
                  e.enr_advisor AS coach, e.enr_partnership_type AS partnership, e.enr_level_code AS deg_level,
                  e.enr_college_code AS college
           FROM enrollments e JOIN mx ON e.enr_pidm = mx.enr_pidm AND e.enr_term_code = mx.mt),
pop AS (SELECT * FROM recent
        WHERE (termcode IN (SELECT term_code FROM ay) OR termcode >= 202060)),
ug AS (SELECT DISTINCT lgpa_pidm AS pidm, lgpa_overall_earned AS credits,
              CAST(trunc(lgpa_overall_gpa * 100) / 100 AS DECIMAL(9, 2)) AS gpa
       FROM gpa_lifetime WHERE lgpa_level_code = 'UG'),
grads AS (SELECT pidm, count(*) AS n, min(d) AS v FROM
          (SELECT DISTINCT deg_pidm AS pidm, deg_term_desc AS d FROM degrees_awarded
           WHERE deg_term_code IN (SELECT term_code FROM ay)) x GROUP BY pidm),
apps AS (SELECT dap_pidm AS pidm, count(*) AS n, min(dap_term_desc) AS v FROM degree_applications, cur
         WHERE dap_term_code >= cur.cur GROUP BY dap_pidm),
rec AS (SELECT tgpa_pidm AS pidm, max(tgpa_term_code) AS max_term FROM gpa_terms, cur
        WHERE tgpa_level_code = 'UG' AND tgpa_term_code < cur.cur GROUP BY tgpa_pidm),
prior AS (SELECT DISTINCT r.pidm, g.tgpa_cumulative_hrs_earned AS cum
          FROM rec r JOIN gpa_terms g ON g.tgpa_pidm = r.pidm AND g.tgpa_term_code = r.max_term
                                     AND g.tgpa_level_code = 'UG'),
near AS (SELECT p.pidm, count(*) AS n, min(e.enr_term_desc) AS v
         FROM prior p JOIN enrollments e ON e.enr_pidm = p.pidm, cur
         WHERE e.enr_term_code = cur.cur AND coalesce(p.cum, 0) + e.enr_hours_bill >= 180 GROUP BY p.pidm),
seq_ns AS (SELECT t.term_desc, (SELECT count(*) FROM term_calendar u, cur
                                WHERE u.term_code >= cur.cur AND u.term_code % 100 IN (10, 30, 90)
                                  AND u.term_code <= t.term_code) AS counter
           FROM term_calendar t, cur WHERE t.term_code >= cur.cur AND t.term_code % 100 IN (10, 30, 90)),
seq_all AS (SELECT t.term_desc, (SELECT count(*) FROM term_calendar u, cur
                                 WHERE u.term_code >= cur.cur AND u.term_code <= t.term_code) AS counter
            FROM term_calendar t, cur WHERE t.term_code >= cur.cur),
cy AS (SELECT m.pidm, m.term_code, y.year_code
       FROM (SELECT DISTINCT hp3_pidm AS pidm, hp3_term_code AS term_code FROM cohort_members
             WHERE hp3_pidm IS NOT NULL) m
       LEFT JOIN (SELECT DISTINCT pidm, term_code, year_code FROM cohort_years) y
         ON y.pidm = m.pidm AND y.term_code = m.term_code),
ms_rows AS (SELECT DISTINCT e.enr_pidm AS pidm,
                   CASE WHEN e.enr_category_code = 'New' THEN 'First term at university'
                        WHEN coalesce(u.credits, 0) + e.enr_hours_bill >= 180 THEN 'Graduating term at university'
                        ELSE 'Mid-Program at university' END AS milestone
            FROM enrollments e LEFT JOIN ug u ON u.pidm = e.enr_pidm, cur
            WHERE e.enr_term_code = cur.cur AND e.enr_level_code = 'UG' AND e.enr_nds_code = 'DS'
              AND e.enr_degree_code IN ('BA', 'BS')
              AND e.enr_pidm IN (SELECT stu_pidm FROM students)
              AND e.enr_pidm NOT IN (SELECT hp3_pidm FROM cohort_members, cur WHERE hp3_term_code = cur.cur)),
ms AS (SELECT pidm, count(*) AS n, min(milestone) AS v FROM ms_rows GROUP BY pidm),
car AS (SELECT DISTINCT reg_pidm AS pidm FROM registrations, cur
        WHERE reg_term_code = cur.cur AND reg_crse_subj_code || ' ' || reg_crse_numb = 'CAR 218'
          AND reg_crse_status_code = 'RE'),
wide AS (
  SELECT p.*, s.stu_id, s.stu_first, s.stu_last, s.stu_email, s.stu_city, s.stu_zip, s.stu_state,
         u.credits, u.gpa, coalesce(u.credits, 0) AS credits0,
         CAST(ceil((180 - coalesce(u.credits, 0)) / 15.0) AS INTEGER) AS n_terms,
         g.n AS g_n, g.v AS g_v, a.n AS a_n, a.v AS a_v, nr.n AS nr_n, nr.v AS nr_v,
         cy.year_code, ms.n AS ms_n, ms.v AS ms_v, car.pidm AS car_pidm
  FROM pop p JOIN students s ON s.stu_pidm = p.pidm
  LEFT JOIN ug u ON u.pidm = p.pidm
  LEFT JOIN grads g ON g.pidm = p.pidm
  LEFT JOIN apps a ON a.pidm = p.pidm
  LEFT JOIN near nr ON nr.pidm = p.pidm
  LEFT JOIN cy ON cy.pidm = p.pidm AND cy.term_code = p.termcode
  LEFT JOIN ms ON ms.pidm = p.pidm
  LEFT JOIN car ON car.pidm = p.pidm),
proj AS (SELECT w.*, sn.term_desc AS t_ns, sa.term_desc AS t_all
         FROM wide w LEFT JOIN seq_ns sn ON sn.counter = w.n_terms LEFT JOIN seq_all sa ON sa.counter = w.n_terms)
SELECT DISTINCT pidm, partnership,
  CASE WHEN g_n IS NOT NULL THEN (CASE WHEN g_n > 1 THEN error('several degree terms') ELSE coalesce(g_v, '') END) || ' Graduate'
       WHEN a_n IS NOT NULL THEN (CASE WHEN a_n > 1 THEN error('several applications') ELSE coalesce(a_v, '') END) || ' Degree Applicant'
       WHEN nr_n IS NOT NULL THEN (CASE WHEN nr_n > 1 THEN error('several near completions') ELSE coalesce(nr_v, '') END) || ' Estimated'
       WHEN t_ns IS NULL OR t_all IS NULL THEN 'N/A'
       WHEN partnership = 'Pathways' THEN t_ns || ' Estimated'
       WHEN partnership IN ('Non-Partnership', 'College Partnerships', 'Day Time', 'Partner Online', 'Univ Online')
         THEN t_all || ' Estimated'
       ELSE 'Missed' END AS graduation
FROM proj
