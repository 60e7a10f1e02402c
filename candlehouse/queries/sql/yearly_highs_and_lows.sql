SELECT stock_id, date_id, close_price,
       max(close_price) OVER with_today AS high_52w, min(close_price) OVER with_today AS low_52w,
       coalesce(close_price > max(close_price) OVER lookback, false) AS is_new_high,
       coalesce(close_price < min(close_price) OVER lookback, false) AS is_new_low
FROM {{dated_facts}}
WHERE close_price > 0
WINDOW with_today AS (PARTITION BY stock_id ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
       lookback AS (PARTITION BY stock_id ORDER BY date
                    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
