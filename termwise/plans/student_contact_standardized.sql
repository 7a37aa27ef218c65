-- Trimmed names, validated lower-case email, five-digit ZIP and two-letter state.
WITH s AS (
  SELECT stu_pidm, stu_id,
         nullif(regexp_replace(stu_first, '^\s+|\s+$', '', 'g'), '') AS first,
         nullif(regexp_replace(stu_last, '^\s+|\s+$', '', 'g'), '') AS last,
         lower(regexp_replace(stu_email, '^\s+|\s+$', '', 'g')) AS email,
         regexp_replace(split_part(stu_zip, '-', 1), '^\s+|\s+$', '', 'g') AS z,
         upper(regexp_replace(stu_state, '^\s+|\s+$', '', 'g')) AS st
  FROM students)
SELECT stu_pidm AS pidm, stu_id AS id, first, last,
       CASE WHEN regexp_full_match(email, '[^@]+@[^@]+') THEN email END AS email,
       CASE WHEN regexp_full_match(CASE WHEN length(z) = 4 THEN '0' || z ELSE z END, '[0-9]{5}')
            THEN CASE WHEN length(z) = 4 THEN '0' || z ELSE z END END AS zip5,
       CASE WHEN regexp_full_match(st, '[A-Z]{2}') THEN st END AS state
FROM s
