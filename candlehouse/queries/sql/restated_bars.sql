WITH copies AS (
    SELECT DISTINCT *, struct_pack(open_price, high_price, low_price, close_price, trade_volume) AS version
    FROM daily_bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
), in_order AS (
    SELECT *, row_number() OVER deliveries AS number, first_value(version) OVER deliveries AS first_version
    FROM copies
    WINDOW deliveries AS (PARTITION BY symbol, trade_date ORDER BY ingestion_timestamp, bar_id)
)
SELECT symbol, trade_date, count(*) AS copies, count(DISTINCT version) AS versions,
       arg_min_null(close_price, number) AS first_close, arg_max_null(close_price, number) AS last_close,
       min(ingestion_timestamp) AS first_seen,
       min(ingestion_timestamp) FILTER (version IS DISTINCT FROM first_version) AS restated_at
FROM in_order
GROUP BY symbol, trade_date
HAVING versions > 1
