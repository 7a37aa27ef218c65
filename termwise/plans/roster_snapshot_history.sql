-- Versions of each student's roster rows over consecutive snapshot dates.
WITH dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS k
               FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots) d),
stored AS (SELECT DISTINCT * FROM roster_snapshots),
sets AS (SELECT pidm, snapshot_date, list_sort(list(row(id, "first", "last", name, email, deg_level, college, program, prog_desc, major, partnership, coach, credits, credit_band,
       gpa, recent_enrolled, graduation, campus, school_year, transfer_ms, career_advisor, car_218, stu_city, zipcode, stu_state))) AS held
         FROM stored GROUP BY pidm, snapshot_date),
islands AS (SELECT pidm, held, k, k - row_number() OVER (PARTITION BY pidm, held ORDER BY k) AS island
            FROM sets JOIN dates USING (snapshot_date)),
versions AS (SELECT pidm, min(k) AS k_from, max(k) AS k_last FROM islands GROUP BY pidm, held, island)
SELECT s.* EXCLUDE (snapshot_date), f.snapshot_date AS valid_from, t.snapshot_date AS valid_to,
       t.snapshot_date IS NULL AS is_current
FROM versions v JOIN dates f ON f.k = v.k_from LEFT JOIN dates t ON t.k = v.k_last + 1
JOIN stored s ON s.pidm IS NOT DISTINCT FROM v.pidm AND s.snapshot_date = f.snapshot_date
