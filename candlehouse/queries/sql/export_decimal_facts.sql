SELECT stock_id, date_id, TRY_CAST(COLUMNS('_price$')::VARCHAR AS DECIMAL(24, 6)), trade_volume,
       TRY_CAST((close_price - open_price)::VARCHAR AS DECIMAL(24, 6)) AS price_change,
       TRY_CAST(((open_price + high_price + low_price + close_price) / 4)::VARCHAR AS DECIMAL(24, 6))
           AS approximate_vwap
FROM fact_stock_prices_daily
