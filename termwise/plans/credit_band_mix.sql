-- Roster students per (partnership group, credit band, standing) and share.
WITH roster AS ({student_roster})
SELECT partnership, credit_band, school_year, count(DISTINCT pidm) AS students,
       count(DISTINCT pidm)::DOUBLE / (SELECT count(DISTINCT pidm) FROM roster) AS share
FROM roster GROUP BY 1, 2, 3
