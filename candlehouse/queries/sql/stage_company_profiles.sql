SELECT symbol, stock_id, name, sector, exchange, industry, ipo_date, is_active, false AS is_new FROM dim_profile_data
UNION ALL
SELECT symbol, (SELECT coalesce(max(stock_id), 0) FROM dim_profile_data) + row_number() OVER (ORDER BY response_id),
       name, sector, exchange, industry, ipo_date, is_active, true
FROM {{first_profiles}} ANTI JOIN dim_profile_data USING (symbol)
