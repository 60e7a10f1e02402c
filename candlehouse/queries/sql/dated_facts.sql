-- The facts with the day that their key names.
SELECT *, strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS date FROM fact_stock_prices_daily
