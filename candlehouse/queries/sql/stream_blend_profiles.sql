SELECT o.response_id AS overview_id, l.response_id AS listing_id,
       symbol, name, sector, exchange, industry, ipo_date, is_active
FROM {{readable_overviews}} o
LEFT JOIN {{readable_listings}} l
  ON l.request_symbol = o.request_symbol AND l.fetched_at BETWEEN o.fetched_at AND o.fetched_at + INTERVAL 60 SECONDS
QUALIFY row_number() OVER (PARTITION BY o.response_id ORDER BY l.fetched_at, l.response_id) = 1
