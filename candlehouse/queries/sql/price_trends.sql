WITH days AS (
    SELECT *, avg(close_price) OVER (PARTITION BY stock_id ORDER BY date ROWS 6 PRECEDING) AS moving_avg
    FROM {{dated_facts}}
)
SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS trading_days,
       avg(close_price) AS mean_close, arg_max(close_price, date) AS last_close,
       arg_max_null(moving_avg, date) AS last_moving_avg, sum(trade_volume)::BIGINT AS total_volume
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM days) JOIN warehouse_profile_data USING (stock_id)
GROUP BY ALL
