-- Students whose latest term is an award-year term or at/after the 202060 floor.
WITH mx AS (SELECT enr_pidm AS pidm, max(enr_term_code) AS termcode FROM enrollments
            WHERE enr_pidm IS NOT NULL GROUP BY enr_pidm),
ay AS (SELECT term_code FROM term_calendar
       WHERE (term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%'))
          OR (term_acyr_code = 2020 AND term_desc LIKE 'Summer%'))
SELECT pidm, termcode FROM mx
WHERE (termcode IN (SELECT term_code FROM ay) OR termcode >= 202060)
  AND pidm IN (SELECT stu_pidm FROM students)
