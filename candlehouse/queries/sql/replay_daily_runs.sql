WITH firsts AS (
    SELECT symbol, trade_date, ingestion_timestamp::DATE AS load_date, close_price FROM {{compact_bar_archive}}
), seen AS (
    SELECT bar.*, list(known.close_price ORDER BY known.trade_date DESC)[1:7] AS closes
    FROM firsts bar
    JOIN firsts known
      ON known.symbol = bar.symbol AND known.trade_date <= bar.trade_date AND known.load_date <= bar.load_date
    GROUP BY ALL
)
SELECT * EXCLUDE (closes), list_avg(closes) AS moving_avg,
       (close_price - closes[2]) / nullif(closes[2], 0) * 100 AS daily_return
FROM seen
