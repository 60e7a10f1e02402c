SELECT stock_id, avg((high_price - low_price) / open_price * 100) AS mean_range_pct,
       avg(ln(trade_volume)) AS mean_log_volume, avg(ln(close_price)) AS mean_log_close
FROM fact_stock_prices_daily
WHERE open_price > 0 AND low_price > 0 AND close_price > 0 AND trade_volume > 0 AND high_price >= low_price
GROUP BY stock_id
HAVING count(*) >= 20
