SELECT * EXCLUDE (in_warehouse)
FROM {{refreshed_bars}}
JOIN {{refreshed_companies}} USING (symbol)
ANTI JOIN fact_stock_prices_daily USING (stock_id, date_id)
WHERE in_warehouse
