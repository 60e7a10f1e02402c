WITH o AS (
    SELECT DISTINCT ON (request_symbol) * FROM {{readable_overviews}}
    WHERE verdict = 'accepted' ORDER BY fetched_at DESC, response_id DESC
), l AS (
    SELECT DISTINCT ON (request_symbol) * FROM {{readable_listings}}
    WHERE verdict = 'accepted' ORDER BY fetched_at DESC, response_id DESC
), latest AS (
    SELECT symbol, o.response_id, struct_pack(name, sector, exchange, industry, ipo_date, is_active) AS offered
    FROM o JOIN l USING (request_symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY o.fetched_at DESC, o.response_id DESC) = 1
), known AS (
    SELECT symbol, stock_id, struct_pack(name, sector, exchange, industry, ipo_date, is_active) AS stored
    FROM dim_profile_data
)
SELECT symbol,
       coalesce(stock_id, coalesce(max(stock_id) OVER (), 0)
                          + row_number() OVER (PARTITION BY stock_id ORDER BY response_id)) AS stock_id,
       unnest(coalesce(offered, stored)),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN offered IS NOT NULL AND offered IS DISTINCT FROM stored THEN 'updated'
            ELSE 'kept' END AS action
FROM known FULL JOIN latest USING (symbol)
