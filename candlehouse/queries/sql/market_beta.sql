WITH paired AS (SELECT *, avg(return_pct) OVER (PARTITION BY date_id) AS market FROM {{positive_returns}})
SELECT stock_id, count(*) AS observations,
       if(count(DISTINCT market) > 1, regr_slope(return_pct, market), NULL) AS beta,
       if(count(DISTINCT market) > 1, regr_intercept(return_pct, market), NULL) AS alpha,
       if(count(DISTINCT market) > 1 AND count(DISTINCT return_pct) > 1, corr(return_pct, market), NULL) AS correlation
FROM paired
GROUP BY stock_id
HAVING count(*) >= 30
