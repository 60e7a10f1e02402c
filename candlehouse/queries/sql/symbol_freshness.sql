WITH offered AS (
    SELECT request_symbol AS symbol, max(fetched_at) AS last_fetched_at,
           max(trade_date) FILTER (trade_date <= fetched_at::DATE) AS newest_offered
    FROM series_responses LEFT JOIN {{series_entries}} ON NOT is_staged AND id = response_id
    GROUP BY request_symbol
), loaded AS (
    SELECT stock_id, max(date) AS newest_loaded FROM {{dated_facts}} GROUP BY ALL
)
SELECT stock_id, symbol, last_fetched_at, newest_offered, newest_loaded,
       (newest_offered - newest_loaded)::INT AS days_behind
FROM warehouse_profile_data LEFT JOIN offered USING (symbol) LEFT JOIN loaded USING (stock_id)
