WITH bars AS (
    SELECT *, symbol AS series, trade_date AS step
    FROM daily_bars
    WHERE symbol IS NOT NULL AND trade_date <= ingestion_timestamp::DATE
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingestion_timestamp, bar_id) = 1
)
SELECT symbol, trade_date, close_price, moving_avg, daily_return
FROM {{measured_bars}}
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
