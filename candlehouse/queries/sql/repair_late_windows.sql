WITH merged AS (
    SELECT *, 0 AS late FROM fact_stock_prices_daily
    UNION ALL
    SELECT *, 1
    FROM landing_stock_prices
    SEMI JOIN {{calendar_days}} USING (date_id)
    ANTI JOIN fact_stock_prices_daily USING (stock_id, date_id)
    WHERE stock_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_id, date_id ORDER BY stock_price_id) = 1
), bars AS (
    SELECT *, stock_id AS series, date_id AS step,
           sum(late) OVER (PARTITION BY stock_id ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS late_bars
    FROM merged
)
SELECT stock_id, date_id, late_bars::INT AS late_bars,
       stored.moving_avg AS old_moving_avg, renewed.moving_avg AS new_moving_avg,
       stored.daily_return AS old_daily_return, renewed.daily_return AS new_daily_return
FROM {{measured_bars}} renewed JOIN {{rebuild_fact_measures}} stored USING (stock_id, date_id)
WHERE late_bars > 0
