WITH landing AS (
    SELECT stock_id, date_id, struct_pack(open_price, high_price, low_price, close_price, trade_volume) AS offered
    FROM landing_stock_prices
    WHERE stock_id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_id, date_id ORDER BY stock_price_id) = 1
), facts AS (
    SELECT stock_id, date_id, struct_pack(open_price, high_price, low_price, close_price, trade_volume) AS stored
    FROM fact_stock_prices_daily
)
SELECT stock_id,
       count(*) FILTER (offered IS NOT DISTINCT FROM stored) AS matching,
       count(*) FILTER (offered IS NOT NULL AND stored IS NOT NULL AND offered IS DISTINCT FROM stored) AS differing,
       count(*) FILTER (stored IS NULL) AS landing_only,
       count(*) FILTER (offered IS NULL) AS fact_only
FROM landing FULL JOIN facts USING (stock_id, date_id)
GROUP BY ALL
