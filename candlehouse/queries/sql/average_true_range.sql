WITH ranges AS (
    SELECT stock_id, date_id, close_price, row_number() OVER history AS number,
           greatest(high_price - low_price, abs(high_price - lag(close_price) OVER history),
                    abs(low_price - lag(close_price) OVER history)) AS true_range
    FROM fact_stock_prices_daily
    WHERE high_price > 0 AND low_price > 0 AND close_price > 0 AND high_price >= low_price
    WINDOW history AS (PARTITION BY stock_id ORDER BY date_id)
), histories AS (
    SELECT *, list(true_range) OVER (PARTITION BY stock_id ORDER BY date_id) AS so_far FROM ranges
)
SELECT stock_id, date_id, true_range,
       if(number < 14, NULL,
          list_reduce([list_avg(so_far[:14])] || so_far[15:], lambda a, x: (13 * a + x) / 14)) AS atr,
       atr / close_price * 100 AS atr_pct
FROM histories
