SELECT * EXCLUDE (stock_price_id), false AS is_new FROM fact_stock_prices_daily
UNION ALL
SELECT * EXCLUDE (stock_price_id), true
FROM landing_stock_prices
SEMI JOIN {{load_profile_dimension}} USING (stock_id)
SEMI JOIN {{calendar_days}} USING (date_id)
ANTI JOIN fact_stock_prices_daily USING (stock_id, date_id)
QUALIFY row_number() OVER (PARTITION BY stock_id, date_id ORDER BY stock_price_id) = 1
