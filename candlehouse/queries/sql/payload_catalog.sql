WITH counted AS (
    SELECT payload_id AS id, count(*) AS entries, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(*) FILTER (symbol IS NOT NULL AND trade_date IS NOT NULL AND payload_id = first_id) AS new_bars
    FROM (SELECT *, min(payload_id) OVER (PARTITION BY symbol, trade_date) AS first_id FROM {{flatten_series}})
    GROUP BY payload_id
)
SELECT id AS payload_id,
       raw_json ->> '$."Meta Data"."1. Information"' AS information,
       raw_json ->> '$."Meta Data"."2. Symbol"' AS symbol,
       raw_json ->> '$."Meta Data"."3. Last Refreshed"' AS last_refreshed,
       raw_json ->> '$."Meta Data"."4. Output Size"' AS output_size,
       raw_json ->> '$."Meta Data"."5. Time Zone"' AS time_zone,
       coalesce(entries, 0) AS entries, first_date, last_date, coalesce(new_bars, 0) AS new_bars
FROM staging_stock_data LEFT JOIN counted USING (id)
