-- The return from each positive close to the stock's next one.
SELECT stock_id, date_id, close_price, previous, (close_price - previous) / previous * 100 AS return_pct
FROM (
    SELECT *, lag(close_price) OVER (PARTITION BY stock_id ORDER BY date_id) AS previous
    FROM fact_stock_prices_daily
    WHERE close_price > 0
)
WHERE previous IS NOT NULL
