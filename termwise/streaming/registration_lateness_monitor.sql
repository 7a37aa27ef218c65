-- Lateness of registration events per load day, repeats once.
SELECT CAST(reg_loaded_ts AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('microsecond', reg_activity_ts, reg_loaded_ts) > 7 * 86400000000) AS late_rows,
       max(date_diff('microsecond', reg_activity_ts, reg_loaded_ts) / 86400000000.0) AS max_lag_days
FROM (SELECT DISTINCT * FROM registrations) r
GROUP BY 1
