-- Every day of the calendar with its key.
SELECT day::DATE AS trade_date, strftime(day, '%Y%m%d')::INT AS date_id
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
