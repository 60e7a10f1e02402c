SELECT stock_id, date_id,
       if(count(return_pct) OVER short = 20, stddev_samp(return_pct) OVER short * sqrt(252), NULL) AS volatility_20,
       if(count(return_pct) OVER long = 60, stddev_samp(return_pct) OVER long * sqrt(252), NULL) AS volatility_60
FROM fact_stock_prices_daily facts LEFT JOIN {{positive_returns}} USING (stock_id, date_id)
WHERE facts.close_price > 0
WINDOW short AS (PARTITION BY stock_id ORDER BY date_id ROWS 19 PRECEDING),
       long AS (PARTITION BY stock_id ORDER BY date_id ROWS 59 PRECEDING)
