SELECT stock_id, (row_number() OVER (PARTITION BY stock_id ORDER BY round(correlation, 9) DESC, peer_id))::INT AS place,
       peer_id, shared_days, correlation
FROM {{industry_pairs}}
QUALIFY place <= 5
