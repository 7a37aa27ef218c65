-- Raw partnership values whose trimmed lower-case form is shared with another raw value.
WITH v AS (SELECT enr_partnership_type AS raw, count(*) AS rows,
                  lower(regexp_replace(enr_partnership_type, '^\s+|\s+$', '', 'g')) AS canonical
           FROM enrollments WHERE enr_partnership_type IS NOT NULL GROUP BY 1)
SELECT raw, canonical, rows, count(*) OVER (PARTITION BY canonical) AS variants
FROM v QUALIFY count(*) OVER (PARTITION BY canonical) >= 2
