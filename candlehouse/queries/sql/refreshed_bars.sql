-- The measured bars inside the calendar once all captured responses are staged after the stored payloads.
-- It assumes that a stored hash describes its stored body, so that skipping a repeated response loses no bar.
WITH bars AS (
    SELECT * EXCLUDE (is_staged, id, date_text), symbol AS series, trade_date AS step
    FROM {{series_entries}}
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY is_staged DESC, id) = 1
)
SELECT * EXCLUDE (trade_date) FROM {{measured_bars}} JOIN {{calendar_days}} USING (trade_date)
