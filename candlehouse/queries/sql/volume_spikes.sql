SELECT stock_id, date_id, trade_volume, median(trade_volume::DOUBLE) OVER earlier AS usual_volume,
       trade_volume / usual_volume AS volume_ratio,
       (close_price - open_price) / nullif(open_price, 0) * 100 AS price_change_pct
FROM fact_stock_prices_daily
WHERE trade_volume >= 0
WINDOW earlier AS (PARTITION BY stock_id ORDER BY date_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND usual_volume > 0 AND trade_volume >= 3 * usual_volume
