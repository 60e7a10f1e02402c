WITH months AS (
    SELECT this.stock_id, year(this.month_start)::INT AS year,
           'return_' || lower(strftime(this.month_start, '%b')) AS name,
           (this.close_price - previous.close_price) / previous.close_price * 100 AS change
    FROM {{month_end_closes}} this
    LEFT JOIN {{month_end_closes}} previous
      ON previous.stock_id = this.stock_id AND previous.month_start = this.month_start - INTERVAL 1 MONTH
)
SELECT *
FROM months PIVOT (max(change) FOR name IN (
    'return_jan', 'return_feb', 'return_mar', 'return_apr', 'return_may', 'return_jun',
    'return_jul', 'return_aug', 'return_sep', 'return_oct', 'return_nov', 'return_dec'
))
