SELECT stock_id, date_id, (high_price - low_price) / open_price * 100 AS range_pct,
       lag(range_pct) OVER (PARTITION BY stock_id ORDER BY date_id) AS previous_range_pct
FROM fact_stock_prices_daily
WHERE open_price > 0 AND low_price > 0 AND high_price >= low_price
QUALIFY previous_range_pct IS NOT NULL AND date_id >= 20250201
