-- Report students per graduation outcome and its kind.
WITH status AS ({graduation_status})
SELECT graduation,
       CASE WHEN graduation LIKE '% Graduate' THEN 'Graduate' WHEN graduation LIKE '% Degree Applicant' THEN 'Degree Applicant'
            WHEN graduation LIKE '% Estimated' THEN 'Estimated' WHEN graduation = 'N/A' THEN 'N/A'
            WHEN graduation = 'Missed' THEN 'Missed' END AS kind,
       count(DISTINCT pidm) AS students
FROM status GROUP BY 1
