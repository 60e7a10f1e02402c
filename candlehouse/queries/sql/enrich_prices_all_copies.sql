WITH bars AS (
    SELECT payload_id, date_text,
           row_number() OVER (ORDER BY stock_id NULLS FIRST, date_text, payload_id) AS stock_price_id,
           stock_id, date_id, open_price, high_price, low_price, close_price, trade_volume,
           stock_id AS series, struct_pack(date_text, payload_id) AS step
    FROM {{flatten_series}} LEFT JOIN dim_profile_data USING (symbol) LEFT JOIN {{calendar_days}} USING (trade_date)
)
SELECT * FROM {{measured_bars}}
