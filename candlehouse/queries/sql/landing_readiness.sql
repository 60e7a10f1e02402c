WITH unloaded AS (
    SELECT stock_id, date_id FROM landing_stock_prices WHERE stock_id IS NOT NULL AND date_id IS NOT NULL
    EXCEPT
    SELECT stock_id, date_id FROM fact_stock_prices_daily
)
SELECT count(*) AS row_count, count(*) > 0 AS ready, (SELECT count(*) FROM unloaded) AS unloaded_keys
FROM landing_stock_prices
