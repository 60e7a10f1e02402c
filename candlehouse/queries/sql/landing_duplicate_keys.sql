SELECT stock_id, date_id, count(*) AS copies,
       count(DISTINCT struct_pack(open_price, high_price, low_price, close_price, trade_volume)) AS versions,
       min(stock_price_id) AS kept_id
FROM landing_stock_prices
WHERE stock_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
