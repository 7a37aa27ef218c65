-- Students, new/returning students and hours per term, with the change from a year earlier.
WITH d AS (SELECT DISTINCT * FROM enrollments),
t AS (SELECT enr_term_code AS termcode, count(DISTINCT enr_pidm) AS students,
             count(DISTINCT enr_pidm) FILTER (WHERE enr_category_code = 'New') AS new_students,
             count(DISTINCT enr_pidm) FILTER (WHERE enr_category_code = 'Returning') AS returning_students,
             CAST(sum(enr_hours_bill) AS DECIMAL(17, 2)) AS hours_billed
      FROM d GROUP BY 1)
SELECT a.termcode, a.students, a.new_students, a.returning_students, a.hours_billed,
       b.students AS students_year_ago, a.students - b.students AS change
FROM t a LEFT JOIN t b ON b.termcode = a.termcode - 100
