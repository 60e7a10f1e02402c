WITH days AS (
    SELECT sector, date_id, count(*) AS stocks, 1 + avg(return_pct) / 100 AS growth
    FROM {{positive_returns}} JOIN warehouse_profile_data USING (stock_id)
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY sector ORDER BY date_id) AS index_level FROM days
