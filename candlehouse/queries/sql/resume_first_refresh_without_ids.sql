WITH bars AS (
    SELECT * EXCLUDE (is_staged, id, date_text), symbol AS series, trade_date AS step
    FROM {{series_entries}}
    WHERE NOT is_staged AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY id) = 1
), companies AS (
    SELECT symbol, row_number() OVER (ORDER BY response_id) AS stock_id FROM {{first_profiles}}
)
SELECT * EXCLUDE (trade_date)
FROM {{measured_bars}} JOIN companies USING (symbol) JOIN {{calendar_days}} USING (trade_date)
