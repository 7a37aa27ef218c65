-- Student counts per (state, ZIP3), per state and in total.
WITH s AS (SELECT upper(regexp_replace(stu_state, '^\s+|\s+$', '', 'g')) AS state,
                  substr(CASE WHEN length(stu_zip) = 4 THEN '0' || stu_zip ELSE stu_zip END, 1, 3) AS zip3
           FROM students)
SELECT 'detail' AS level, state, zip3, count(*) AS students FROM s GROUP BY state, zip3
UNION ALL SELECT 'state', state, NULL, count(*) FROM s GROUP BY state
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM s
