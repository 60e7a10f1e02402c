WITH stocks AS (
    SELECT symbol, sector, count(*) AS trading_days,
           (arg_max(close_price, date_id) - arg_min(close_price, date_id))
               / nullif(arg_min(close_price, date_id), 0) * 100 AS total_return_pct,
           avg(daily_return) AS mean_daily_return,
           count(*) FILTER (is_bullish_day) AS bullish_days, count(*) FILTER (is_bearish_day) AS bearish_days
    FROM {{rebuild_fact_measures}} JOIN warehouse_profile_data USING (stock_id)
    GROUP BY symbol, sector
)
SELECT *, if(total_return_pct IS NULL, NULL, rank() OVER by_return)::INT AS sector_rank
FROM stocks
WINDOW by_return AS (PARTITION BY sector ORDER BY total_return_pct DESC NULLS LAST)
