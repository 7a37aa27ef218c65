-- Season-and-year label of every enrolled term code.
SELECT termcode,
       CASE substr(CAST(termcode AS VARCHAR), 5, 2)
            WHEN '10' THEN 'Winter ' || substr(CAST(termcode AS VARCHAR), 1, 4)
            WHEN '30' THEN 'Spring ' || substr(CAST(termcode AS VARCHAR), 1, 4)
            WHEN '60' THEN 'Summer ' || substr(CAST(termcode AS VARCHAR), 1, 4)
            WHEN '90' THEN 'Fall ' || substr(CAST(termcode AS VARCHAR), 1, 4)
       END AS label
FROM (SELECT DISTINCT enr_term_code AS termcode FROM enrollments) t
