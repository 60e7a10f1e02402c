WITH findings AS (
    SELECT symbol,
           trade_date IS NULL OR year(trade_date) NOT BETWEEN 2010 AND 2030 OR isodow(trade_date) > 5 AS bad_date,
           open_price + high_price + low_price + close_price + trade_volume IS NULL AS missing_value,
           least(open_price, high_price, low_price, close_price) <= 0 AS non_positive_price,
           high_price < open_price OR high_price < low_price OR high_price < close_price
               OR low_price > open_price OR low_price > close_price AS broken_range,
           trade_volume < 0 AS negative_volume
    FROM (SELECT DISTINCT * FROM daily_bars)
)
SELECT symbol, count(*) AS bars,
       count(*) FILTER (bad_date) AS bad_date,
       count(*) FILTER (missing_value) AS missing_value,
       count(*) FILTER (non_positive_price) AS non_positive_price,
       count(*) FILTER (broken_range) AS broken_range,
       count(*) FILTER (negative_volume) AS negative_volume,
       count(*) FILTER (NOT (bad_date OR missing_value OR non_positive_price
                             OR broken_range OR negative_volume)) AS clean
FROM findings
GROUP BY symbol
