SELECT stock_id, date_id,
       (SELECT coalesce(max(stock_price_id), 0) FROM fact_stock_prices_daily)
           + row_number() OVER (ORDER BY bar_id) AS stock_price_id,
       open_price, high_price, low_price, close_price, trade_volume
FROM {{compact_bar_archive}}
JOIN warehouse_profile_data USING (symbol)
JOIN {{calendar_days}} USING (trade_date)
ANTI JOIN fact_stock_prices_daily USING (stock_id, date_id)
