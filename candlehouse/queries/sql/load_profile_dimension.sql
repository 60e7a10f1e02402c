SELECT * EXCLUDE (ingestion_timestamp), false AS is_new FROM warehouse_profile_data
UNION ALL
SELECT * EXCLUDE (ingestion_timestamp), true
FROM dim_profile_data
WHERE stock_id NOT IN (SELECT stock_id FROM warehouse_profile_data)
  AND symbol NOT IN (SELECT symbol FROM warehouse_profile_data)
