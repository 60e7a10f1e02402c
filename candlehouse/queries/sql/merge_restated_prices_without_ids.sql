WITH latest AS (
    SELECT stock_id, date_id, struct_pack(open_price, high_price, low_price, close_price, trade_volume) AS offered
    FROM daily_bars bars JOIN warehouse_profile_data USING (symbol) JOIN {{calendar_days}} USING (trade_date)
    QUALIFY row_number() OVER (PARTITION BY stock_id, date_id ORDER BY bars.ingestion_timestamp DESC, bar_id DESC) = 1
), facts AS (
    SELECT stock_id, date_id, struct_pack(open_price, high_price, low_price, close_price, trade_volume) AS stored
    FROM fact_stock_prices_daily
)
SELECT stock_id, date_id, unnest(coalesce(offered, stored)),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN offered IS NOT NULL AND offered IS DISTINCT FROM stored THEN 'updated'
            ELSE 'kept' END AS action
FROM facts FULL JOIN latest USING (stock_id, date_id)
