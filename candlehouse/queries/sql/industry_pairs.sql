-- Every ordered pair of stocks in an industry that has a correlation, by brute force.
WITH returns AS (SELECT * FROM {{positive_returns}} JOIN warehouse_profile_data USING (stock_id))
SELECT a.stock_id, b.stock_id AS peer_id, count(*) AS shared_days, corr(a.return_pct, b.return_pct) AS correlation
FROM returns a JOIN returns b ON a.industry = b.industry AND a.date_id = b.date_id AND a.stock_id <> b.stock_id
GROUP BY ALL
HAVING count(*) >= 60 AND min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
