SELECT month(date)::INT AS month, isodow(date)::INT AS day_of_week, count(*) AS bars,
       avg(coalesce(close_price > open_price, false)::INT) AS bullish_share,
       avg((close_price - open_price) / nullif(open_price, 0) * 100) AS mean_change_pct,
       avg((high_price - low_price) / nullif(open_price, 0) * 100) AS mean_range_pct,
       avg(trade_volume) AS mean_volume
FROM {{dated_facts}}
GROUP BY CUBE (month, day_of_week)
