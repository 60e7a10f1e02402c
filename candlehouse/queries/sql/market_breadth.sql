WITH days AS (
    SELECT exchange, date_id, count(*) FILTER (close_price > previous) AS advancers,
           count(*) FILTER (close_price < previous) AS decliners, count(*) FILTER (close_price = previous) AS unchanged
    FROM {{positive_returns}} JOIN warehouse_profile_data USING (stock_id)
    GROUP BY ALL
)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY date_id))::BIGINT AS advance_decline_line
FROM days
