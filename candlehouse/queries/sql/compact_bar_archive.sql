SELECT symbol, trade_date, * EXCLUDE (symbol, trade_date), count(DISTINCT bar_id) OVER bar AS copies
FROM daily_bars
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (bar ORDER BY ingestion_timestamp, bar_id) = 1
