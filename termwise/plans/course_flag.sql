-- CAR 218 registration flag per report-population student.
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
car AS (SELECT DISTINCT reg_pidm AS pidm FROM registrations, cur
        WHERE reg_term_code = cur.cur AND reg_crse_subj_code || ' ' || reg_crse_numb = 'CAR 218'
          AND reg_crse_status_code = 'RE')
SELECT DISTINCT pidm, CASE WHEN car_pidm IS NOT NULL THEN 'Yes' ELSE 'No' END AS car_218
FROM pop LEFT JOIN (SELECT pidm AS car_pidm FROM car) c ON c.car_pidm = pop.pidm
