SELECT stock_price_id, if(stock_id IS NULL, 'null_stock', 'unknown_stock') AS violation, stock_id, date_id
FROM landing_stock_prices ANTI JOIN warehouse_profile_data USING (stock_id)
UNION ALL
SELECT stock_price_id, if(date_id IS NULL, 'null_date', 'unknown_date'), stock_id, date_id
FROM landing_stock_prices ANTI JOIN {{calendar_days}} USING (date_id)
