SELECT if(grouping(symbol) = 0, 'symbol', 'sector') AS scope, if(grouping(symbol) = 0, symbol, sector) AS label,
       count(*) AS bars, avg(daily_volatility_pct) AS mean_range_pct, max(daily_volatility_pct) AS max_range_pct,
       stddev_samp(daily_return) AS return_stddev
FROM {{rebuild_fact_measures}} JOIN warehouse_profile_data USING (stock_id)
GROUP BY GROUPING SETS ((symbol), (sector))
