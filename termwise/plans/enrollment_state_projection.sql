-- Expected enrolled / stopped-out / graduated counts over six regular terms from pooled transitions.
WITH RECURSIVE reg AS (SELECT term_code AS t, lead(term_code) OVER (ORDER BY term_code) AS u
             FROM term_calendar WHERE term_code % 100 IN (10, 30, 90)),
steps AS (SELECT t, u FROM reg WHERE t BETWEEN 201990 AND 202110 AND u IS NOT NULL),
e AS (SELECT DISTINCT enr_pidm AS pidm, enr_term_code AS term FROM enrollments
      WHERE enr_pidm IS NOT NULL AND enr_term_code IS NOT NULL),
firsts AS (SELECT pidm, min(term) AS first_term FROM e GROUP BY 1),
d AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS dt FROM degrees_awarded GROUP BY 1),
people AS (SELECT pidm FROM firsts UNION SELECT pidm FROM d),
terms AS (SELECT t AS x FROM steps UNION SELECT u FROM steps UNION SELECT 202130),
st AS (SELECT p.pidm, x AS t,
              CASE WHEN d.dt <= x THEN 'G'
                   WHEN EXISTS (SELECT 1 FROM e WHERE e.pidm = p.pidm AND e.term = x) THEN 'E'
                   WHEN f.first_term < x THEN 'S' END AS state
       FROM people p CROSS JOIN terms LEFT JOIN d ON d.pidm = p.pidm LEFT JOIN firsts f ON f.pidm = p.pidm),
trans AS (SELECT a.state AS a, b.state AS b, count(*) AS n
          FROM steps s JOIN st a ON a.t = s.t JOIN st b ON b.t = s.u AND b.pidm = a.pidm
          WHERE a.state IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a, b, n::DOUBLE / sum(n) OVER (PARTITION BY a) AS prob FROM trans),
start AS (SELECT state, count(*)::DOUBLE AS v FROM st WHERE t = 202130 AND state IS NOT NULL GROUP BY 1),
states AS (SELECT * FROM (VALUES ('E'), ('S'), ('G')) s(state)),
vec AS (SELECT 0 AS step, s.state, coalesce(start.v, 0) AS v FROM states s LEFT JOIN start USING (state)
        UNION ALL
        SELECT vec.step + 1, s.state,
               (SELECT coalesce(sum(v2.v * p.prob), 0) FROM vec v2 JOIN p ON p.a = v2.state
                WHERE v2.step = vec.step AND p.b = s.state)
        FROM (SELECT DISTINCT step FROM vec) vec, states s WHERE vec.step < 6)
SELECT CAST(step AS INTEGER) AS step, state, v AS expected FROM vec WHERE step >= 1
