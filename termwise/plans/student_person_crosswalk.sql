-- One person per student record: records chained by equal emails, or equal names and ZIPs.
WITH RECURSIVE c AS (SELECT pidm, email, lower(first) || chr(1) || lower(last) || chr(1) || zip5 AS name FROM ({student_contact_standardized}) s),
links AS (SELECT a.pidm AS a, b.pidm AS b FROM c a JOIN c b ON a.email = b.email
          UNION SELECT a.pidm, b.pidm FROM c a JOIN c b ON a.name = b.name),
reached AS (SELECT pidm, pidm AS other FROM c UNION SELECT r.pidm, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT pidm, min(other) AS person_id, count(*) AS records FROM reached GROUP BY pidm
