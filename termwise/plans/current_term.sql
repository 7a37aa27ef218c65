-- Highest term that started strictly before 2021-04-15.
SELECT CAST(max(term_code) AS INTEGER) AS current_term FROM term_calendar
WHERE term_start_date < DATE '2021-04-15'
