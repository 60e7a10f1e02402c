SELECT symbol, trade_date, payload_id, open_price, high_price, low_price, close_price, trade_volume
FROM {{flatten_series}}
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
ORDER BY symbol, trade_date, payload_id
LIMIT 20
