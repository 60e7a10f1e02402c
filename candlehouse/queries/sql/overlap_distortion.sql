WITH first_copies AS (
    SELECT * FROM {{enrich_prices_all_copies}}
    QUALIFY payload_id = min(payload_id) OVER (PARTITION BY stock_id, date_id)
)
SELECT stock_id, count(*) AS days,
       count(*) FILTER (abs(c.moving_avg - m.moving_avg) > 1e-9
                        OR (c.moving_avg IS NULL) <> (m.moving_avg IS NULL)) AS wrong_moving_avg_days,
       max(abs(c.moving_avg - m.moving_avg)) AS max_moving_avg_error,
       count(*) FILTER (abs(c.daily_return - m.daily_return) > 1e-9
                        OR (c.daily_return IS NULL) <> (m.daily_return IS NULL)) AS wrong_daily_return_days,
       max(abs(c.daily_return - m.daily_return)) AS max_daily_return_error
FROM first_copies c JOIN {{enrich_prices}} m USING (stock_id, date_id)
GROUP BY stock_id
