-- Caseload per (career advisor, campus) on the roster.
WITH roster AS ({student_roster})
SELECT career_advisor, campus, count(DISTINCT pidm) AS students,
       count(DISTINCT pidm) FILTER (WHERE graduation LIKE '% Estimated' OR graduation LIKE '% Degree Applicant') AS near_graduation,
       count(DISTINCT pidm) FILTER (WHERE car_218 = 'Yes') AS car_218_yes
FROM roster GROUP BY 1, 2
