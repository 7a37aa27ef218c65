-- Remaining terms and projected terms per report-population student.
WITH cur AS (SELECT max(term_code) AS cur FROM term_calendar WHERE term_start_date < DATE '2021-04-15'),
ay AS (SELECT term_code FROM term_calendar
       WHERE (term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%'))
          OR (term_acyr_code = 2020 AND term_desc LIKE 'Summer%')),
latest AS (SELECT e.* FROM enrollments e JOIN (SELECT enr_pidm, max(enr_term_code) AS mt FROM enrollments GROUP BY enr_pidm) m
             ON m.enr_pidm = e.enr_pidm AND m.mt = e.enr_term_code),
pop AS (SELECT enr_pidm AS pidm, enr_term_code AS termcode, enr_level_code AS deg_level, enr_partnership_type AS partnership,
               enr_campus_code AS campus, enr_program_code AS program
        FROM latest
        WHERE enr_pidm IN (SELECT stu_pidm FROM students)
          AND (enr_term_code IN (SELECT term_code FROM ay) OR enr_term_code >= 202060)),
ug AS (SELECT DISTINCT lgpa_pidm AS pidm, lgpa_overall_earned AS credits FROM gpa_lifetime WHERE lgpa_level_code = 'UG'),
seq_ns AS (SELECT t.term_desc, (SELECT count(*) FROM term_calendar u, cur
                                WHERE u.term_code >= cur.cur AND u.term_code % 100 IN (10, 30, 90)
                                  AND u.term_code <= t.term_code) AS counter
           FROM term_calendar t, cur WHERE t.term_code >= cur.cur AND t.term_code % 100 IN (10, 30, 90)),
seq_all AS (SELECT t.term_desc, (SELECT count(*) FROM term_calendar u, cur
                                 WHERE u.term_code >= cur.cur AND u.term_code <= t.term_code) AS counter
            FROM term_calendar t, cur WHERE t.term_code >= cur.cur)
SELECT DISTINCT n.pidm, n.n_terms AS remaining_terms, sn.term_desc AS term_no_summer, sa.term_desc AS term_all
FROM (SELECT pop.pidm, CAST(ceil((180 - coalesce(credits, 0)) / 15.0) AS INTEGER) AS n_terms
      FROM pop LEFT JOIN ug ON ug.pidm = pop.pidm) n
LEFT JOIN seq_ns sn ON sn.counter = n.n_terms LEFT JOIN seq_all sa ON sa.counter = n.n_terms
