SELECT date_id, if(return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date_id, side ORDER BY abs(return_pct) DESC, stock_id))::INT AS place,
       stock_id, symbol, close_price, return_pct
FROM {{positive_returns}} JOIN warehouse_profile_data USING (stock_id)
WHERE return_pct <> 0
QUALIFY place <= 10
