WITH bars AS (
    SELECT symbol, trade_date, stock_id, date_id, open_price, high_price, low_price, close_price, trade_volume,
           symbol AS series, trade_date AS step
    FROM {{flatten_series}} LEFT JOIN dim_profile_data USING (symbol) LEFT JOIN {{calendar_days}} USING (trade_date)
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY payload_id) = 1
)
SELECT * FROM {{measured_bars}}
