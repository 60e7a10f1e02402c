WITH bars AS (
    SELECT stock_id, date_id, * EXCLUDE (stock_id, date_id),
           lag(close_price) OVER (PARTITION BY stock_id ORDER BY date_id) AS prev_close,
           stock_id AS series, date_id AS step
    FROM fact_stock_prices_daily
)
SELECT * FROM {{measured_bars}}
