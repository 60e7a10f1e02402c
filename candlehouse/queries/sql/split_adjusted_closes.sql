WITH linked AS (
    SELECT *, lag(close_price) OVER (PARTITION BY stock_id ORDER BY date_id) AS previous
    FROM fact_stock_prices_daily
    WHERE open_price > 0 AND close_price > 0
), factors AS (
    SELECT stock_id, date_id, close_price,
           coalesce([k::DOUBLE FOR k IN range(2, 11) IF abs(previous / open_price / k - 1) <= 0.04][1],
                    [1 / k FOR k IN range(2, 11) IF abs(open_price / previous / k - 1) <= 0.04][1], 1) AS split_factor
    FROM linked
)
SELECT *, close_price / coalesce(product(split_factor) OVER later, 1) AS adjusted_close
FROM factors
WINDOW later AS (PARTITION BY stock_id ORDER BY date_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
