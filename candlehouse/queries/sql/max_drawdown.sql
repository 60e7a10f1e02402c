WITH peaks AS (
    SELECT stock_id, date_id, close_price, max(close_price) OVER (PARTITION BY stock_id ORDER BY date_id) AS peak
    FROM fact_stock_prices_daily
    WHERE close_price > 0
), troughs AS (
    SELECT stock_id, peak, (peak - close_price) / peak * 100 AS drawdown, if(drawdown > 0, date_id, NULL) AS trough_id
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY drawdown DESC, date_id) = 1
)
SELECT stock_id, drawdown AS max_drawdown_pct,
       (SELECT max(date_id) FROM peaks p
        WHERE p.stock_id = t.stock_id AND date_id < trough_id AND close_price = t.peak) AS peak_date_id,
       trough_id AS trough_date_id,
       (SELECT min(date_id) FROM peaks p
        WHERE p.stock_id = t.stock_id AND date_id > trough_id AND close_price >= t.peak) AS recovery_date_id
FROM troughs t
