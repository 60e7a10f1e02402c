SELECT symbol, stock_id, name, sector, exchange, industry, ipo_date, is_active, false AS is_new FROM dim_profile_data
UNION ALL
SELECT symbol, (SELECT coalesce(max(stock_id), 0) FROM dim_profile_data) + row_number() OVER (ORDER BY min(bar_id)),
       NULL, NULL, NULL, NULL, NULL, true, true
FROM daily_bars ANTI JOIN dim_profile_data USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY symbol
