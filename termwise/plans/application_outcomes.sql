-- What became of applications to graduate, per applied term.
WITH a AS (SELECT DISTINCT dap_pidm AS pidm, dap_term_code AS termcode FROM degree_applications),
d AS (SELECT deg_pidm AS pidm, min(deg_term_code) AS dt FROM degrees_awarded GROUP BY 1)
SELECT termcode, count(*) AS applicants,
       count(*) FILTER (WHERE dt = termcode) AS on_time,
       count(*) FILTER (WHERE dt > termcode) AS later,
       count(*) FILTER (WHERE dt < termcode) AS earlier,
       count(*) FILTER (WHERE dt IS NULL) AS none
FROM a LEFT JOIN d ON d.pidm = a.pidm
GROUP BY 1
