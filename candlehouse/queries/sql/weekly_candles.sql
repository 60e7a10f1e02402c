SELECT stock_id, date_trunc('week', date)::DATE AS week_start, count(*)::INT AS trading_days,
       arg_min(open_price, date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, date) AS close_price, sum(trade_volume)::BIGINT AS trade_volume,
       sum(typical * trade_volume) FILTER (trade_volume > 0)
           / sum(trade_volume) FILTER (trade_volume > 0 AND typical IS NOT NULL) AS weighted_price
FROM (SELECT *, (open_price + high_price + low_price + close_price) / 4 AS typical FROM {{dated_facts}})
GROUP BY stock_id, week_start
