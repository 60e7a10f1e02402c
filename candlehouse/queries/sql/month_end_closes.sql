-- Each stock's last positive close of each month.
SELECT stock_id, date_trunc('month', date)::DATE AS month_start, arg_max(close_price, date) AS close_price
FROM {{dated_facts}}
WHERE close_price > 0
GROUP BY ALL
