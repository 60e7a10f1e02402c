SELECT * EXCLUDE (stock_price_id, ingestion_timestamp, stocks_traded)
FROM fact_stock_prices_daily JOIN warehouse_profile_data USING (stock_id) JOIN {{trading_calendar}} USING (date_id)
