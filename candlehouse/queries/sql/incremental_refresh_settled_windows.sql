-- The window measures that no batch boundary can affect, because no earlier bar arrives in a later response.
WITH arrivals AS (
    SELECT symbol, trade_date, min(struct_pack(is_streamed := NOT is_staged, id := if(is_staged, 0, id))) AS arrival
    FROM {{series_entries}}
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
), settled AS (
    SELECT * FROM arrivals
    QUALIFY arrival = max(arrival) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING)
)
SELECT stock_id, date_id, moving_avg, daily_return
FROM settled
JOIN {{calendar_days}} USING (trade_date)
JOIN {{refreshed_bars}} USING (symbol, date_id)
JOIN warehouse_profile_data USING (symbol)
ANTI JOIN fact_stock_prices_daily USING (stock_id, date_id)
