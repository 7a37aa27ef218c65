-- Projected against actual graduation terms, as of every past term.
WITH c AS (SELECT term_code AS c FROM term_calendar WHERE term_code <= 202130),
seq AS (SELECT c.c, 'all' AS calendar, t.term_code AS projected, row_number() OVER (PARTITION BY c.c ORDER BY t.term_code) AS counter
        FROM c JOIN term_calendar t ON t.term_code >= c.c
        UNION ALL
        SELECT c.c, 'no_summer', t.term_code, row_number() OVER (PARTITION BY c.c ORDER BY t.term_code)
        FROM c JOIN term_calendar t ON t.term_code >= c.c AND t.term_code % 100 IN (10, 30, 90)),
deg AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS actual FROM degrees_awarded WHERE deg_level_code = 'UG' GROUP BY 1),
st AS (SELECT p.pidm, p.termcode, CAST(ceil((180 - p.prior_credits) / 15.0) AS INTEGER) AS remaining
       FROM ({prior_cumulative_credits}) p
       WHERE p.prior_credits < 180
         AND EXISTS (SELECT 1 FROM enrollments e WHERE e.enr_pidm = p.pidm AND e.enr_term_code = p.termcode AND e.enr_level_code = 'UG')),
kept AS (SELECT s.c, s.calendar, s.projected, d.actual
         FROM st JOIN seq s ON s.c = st.termcode AND s.counter = st.remaining LEFT JOIN deg d ON d.pidm = st.pidm
         WHERE s.projected <= 202130 AND (d.actual IS NULL OR d.actual >= s.c))
SELECT c AS termcode, calendar, count(*) AS projections, count(*) FILTER (WHERE actual < projected) AS early,
       count(*) FILTER (WHERE actual = projected) AS on_time, count(*) FILTER (WHERE actual > projected) AS late,
       count(*) FILTER (WHERE actual IS NULL) AS not_graduated,
       count(*) FILTER (WHERE actual <= projected)::DOUBLE / count(*) AS rate
FROM kept GROUP BY 1, 2
