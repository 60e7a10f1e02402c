-- All steps but 'enrich', whose count depends on which responses repeat a payload, and so on the content hash.
WITH bars AS (
    SELECT DISTINCT symbol, trade_date FROM {{series_entries}} WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
), items AS (
    SELECT feed AS step, verdict AS reason FROM {{judged_responses}} WHERE verdict <> 'accepted'
    UNION ALL
    SELECT feed, 'unpaired' FROM {{judged_responses}} WHERE verdict = 'accepted' AND feed <> 'series'
    QUALIFY count(DISTINCT feed) OVER (PARTITION BY request_symbol) = 1
    UNION ALL
    SELECT 'load_companies', 'symbol_clash' FROM {{refreshed_companies}} WHERE NOT in_warehouse
    UNION ALL
    SELECT 'load_facts',
           CASE WHEN stock_id IS NULL THEN 'null_stock' WHEN NOT in_warehouse THEN 'unknown_stock' ELSE 'null_date' END
    FROM bars LEFT JOIN {{refreshed_companies}} USING (symbol) LEFT JOIN {{calendar_days}} USING (trade_date)
    WHERE in_warehouse IS NOT TRUE OR date_id IS NULL
)
SELECT step, reason, count(*) AS rejected FROM items GROUP BY ALL
