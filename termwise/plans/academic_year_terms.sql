-- Award-year terms of 2021: Fall/Winter/"Ppring" terms of 2021 plus Summer of 2020.
SELECT term_code AS termcode FROM term_calendar
WHERE term_acyr_code = 2021 AND (term_desc LIKE 'Fall%' OR term_desc LIKE 'Winter%' OR term_desc LIKE 'Ppring%')
UNION
SELECT term_code FROM term_calendar WHERE term_acyr_code = 2020 AND term_desc LIKE 'Summer%'
