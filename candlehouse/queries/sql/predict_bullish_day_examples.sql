SELECT stock_id, date_id, close_price > open_price AS is_bullish_day
FROM fact_stock_prices_daily
WHERE open_price > 0 AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY date_id) > 1 AND date_id >= 20250201
