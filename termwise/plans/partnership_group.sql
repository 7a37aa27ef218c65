-- Report group of every raw partnership type.
SELECT partnership_type,
       CASE WHEN partnership_type IN ('Non-partnership', 'College Partnerships', 'Day Time') THEN 'Transfer'
            WHEN partnership_type IN ('Partner Online', 'Univ Online') THEN 'Univ Online'
            ELSE partnership_type END AS partnership_group
FROM (SELECT DISTINCT enr_partnership_type AS partnership_type FROM enrollments) t
