-- The roster snapshot of 2021-04-15 as read back: the roster with its snapshot date.
SELECT DATE '2021-04-15' AS snapshot_date, r.* FROM ({student_roster}) r
