SELECT stock_id, bars.* EXCLUDE (symbol, moving_avg, daily_return)
FROM {{refreshed_bars}} bars
JOIN warehouse_profile_data USING (symbol)
ANTI JOIN fact_stock_prices_daily USING (stock_id, date_id)
