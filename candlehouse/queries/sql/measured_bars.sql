-- The eight measures of the caller's `bars`, which form one sequence per `series` in the order of `step`.
SELECT * EXCLUDE (series, step),
       avg(close_price) OVER (history ROWS 6 PRECEDING) AS moving_avg,
       close_price - open_price AS price_change,
       (close_price - open_price) / nullif(open_price, 0) * 100 AS price_change_pct,
       (high_price - low_price) / nullif(open_price, 0) * 100 AS daily_volatility_pct,
       (open_price + high_price + low_price + close_price) / 4 AS approximate_vwap,
       coalesce(close_price > open_price, false) AS is_bullish_day,
       coalesce(close_price < open_price, false) AS is_bearish_day,
       (close_price - lag(close_price) OVER history) / nullif(lag(close_price) OVER history, 0) * 100 AS daily_return
FROM bars
WINDOW history AS (PARTITION BY series ORDER BY step)
