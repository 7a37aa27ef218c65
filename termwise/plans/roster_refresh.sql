-- The roster over the merged enrollments, without students for whom a lookup finds several values.
WITH merged AS ({enrollment_merge_updates}),
roster AS (SELECT * FROM (WITH enrollments AS (SELECT * FROM merged) SELECT * FROM ({student_roster MARKED}) r) x)
SELECT * FROM roster
WHERE pidm NOT IN (SELECT pidm FROM roster WHERE starts_with(graduation, '!') OR starts_with(transfer_ms, '!'))
