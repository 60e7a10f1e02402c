WITH spans AS (
    SELECT stock_id, min(date_id) AS first_id, max(date_id) AS last_id FROM fact_stock_prices_daily GROUP BY ALL
), expected AS (
    SELECT stock_id, date_id
    FROM spans JOIN (SELECT DISTINCT date_id FROM fact_stock_prices_daily) ON date_id BETWEEN first_id AND last_id
), runs AS (
    SELECT *, count(stock_price_id) OVER (PARTITION BY stock_id ORDER BY date_id) AS facts_before
    FROM expected LEFT JOIN fact_stock_prices_daily USING (stock_id, date_id)
)
SELECT stock_id, min(date_id) AS from_date_id, max(date_id) AS to_date_id, count(*)::INT AS missing_days
FROM runs
WHERE stock_price_id IS NULL
GROUP BY stock_id, facts_before
