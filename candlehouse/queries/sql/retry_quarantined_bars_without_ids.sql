WITH quarantined AS (
    SELECT * EXCLUDE (stock_id) FROM {{enrich_prices}}
    WHERE date_id IS NULL OR (stock_id IN (SELECT stock_id FROM {{load_profile_dimension}})) IS NOT TRUE
), retried AS (
    SELECT * EXCLUDE (in_warehouse),
           CASE WHEN stock_id IS NULL THEN 'null_stock'
                WHEN NOT in_warehouse THEN 'unknown_stock'
                WHEN date_id IS NULL THEN 'null_date'
                ELSE 'loaded' END AS outcome
    FROM quarantined LEFT JOIN {{refreshed_companies}} USING (symbol)
)
SELECT * REPLACE (if(outcome = 'loaded', stock_id, NULL) AS stock_id, if(outcome = 'loaded', date_id, NULL) AS date_id)
FROM retried
