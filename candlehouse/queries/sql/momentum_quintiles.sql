WITH closes AS {{month_end_closes}}, returns AS (
    SELECT m.stock_id, m.month_start, (m.close_price - p.close_price) / p.close_price * 100 AS past_return,
           (n.close_price - m.close_price) / m.close_price * 100 AS next_return
    FROM closes m
    JOIN closes p ON p.stock_id = m.stock_id AND p.month_start = m.month_start - INTERVAL 3 MONTHS
    JOIN closes n ON n.stock_id = m.stock_id AND n.month_start = m.month_start + INTERVAL 1 MONTH
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY past_return, stock_id) AS number,
           count(*) OVER (PARTITION BY month_start) AS members
    FROM returns
)
SELECT month_start, (5 * (number - 1) // members + 1)::INT AS quintile, count(*) AS stocks,
       avg(past_return) AS mean_past_return, avg(next_return) AS mean_next_return
FROM numbered
GROUP BY ALL
