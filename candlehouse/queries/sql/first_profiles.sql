-- Each symbol's first blended profile.
WITH o AS (
    SELECT DISTINCT ON (request_symbol) * FROM {{readable_overviews}} WHERE verdict = 'accepted' ORDER BY response_id
), l AS (
    SELECT DISTINCT ON (request_symbol) * FROM {{readable_listings}} WHERE verdict = 'accepted' ORDER BY response_id
)
SELECT o.response_id, symbol, name, sector, exchange, industry, ipo_date, is_active
FROM o JOIN l USING (request_symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY o.response_id) = 1
