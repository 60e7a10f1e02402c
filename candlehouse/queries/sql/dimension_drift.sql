SELECT symbol, s.stock_id AS staging_id, w.stock_id AS warehouse_id,
       CASE WHEN w.stock_id IS NULL THEN 'staging_only'
            WHEN s.stock_id IS NULL THEN 'warehouse_only'
            WHEN s.stock_id <> w.stock_id THEN 'other_key'
            WHEN (s.name, s.sector, s.exchange, s.industry, s.ipo_date, s.is_active) IS DISTINCT FROM
                 (w.name, w.sector, w.exchange, w.industry, w.ipo_date, w.is_active) THEN 'other_attributes'
       END AS drift
FROM dim_profile_data s FULL JOIN warehouse_profile_data w USING (symbol)
WHERE drift IS NOT NULL
