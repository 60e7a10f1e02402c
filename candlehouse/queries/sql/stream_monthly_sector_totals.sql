SELECT sector, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bars,
       count(*) FILTER (close_price > open_price) AS bullish_bars,
       count(*) FILTER (close_price < open_price) AS bearish_bars, sum(trade_volume)::BIGINT AS total_volume
FROM {{compact_bar_archive}} JOIN warehouse_profile_data USING (symbol)
WHERE year(trade_date) BETWEEN 2010 AND 2030
GROUP BY ALL
