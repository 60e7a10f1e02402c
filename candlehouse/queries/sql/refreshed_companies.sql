-- The staged companies after a refresh, and whether the warehouse then has each one's key.
WITH taken AS (
    SELECT stock_id FROM dim_profile_data UNION ALL SELECT stock_id FROM warehouse_profile_data
), staged AS (
    SELECT symbol, stock_id FROM dim_profile_data
    UNION ALL
    SELECT symbol, (SELECT coalesce(max(stock_id), 0) FROM taken) + row_number() OVER (ORDER BY response_id)
    FROM {{first_profiles}} ANTI JOIN dim_profile_data USING (symbol)
)
SELECT *, stock_id IN (SELECT stock_id FROM warehouse_profile_data)
          OR symbol NOT IN (SELECT symbol FROM warehouse_profile_data) AS in_warehouse
FROM staged
