WITH closes AS (SELECT stock_id, date_id, date, close_price AS close FROM {{dated_facts}} WHERE close_price > 0)
SELECT c.stock_id, c.date_id,
       (c.close - w.close) / w.close * 100 AS return_7d, (c.close - m.close) / m.close * 100 AS return_30d,
       (c.close - q.close) / q.close * 100 AS return_91d, (c.close - y.close) / y.close * 100 AS return_365d
FROM closes c
ASOF LEFT JOIN closes w ON w.stock_id = c.stock_id AND w.date <= c.date - 7
ASOF LEFT JOIN closes m ON m.stock_id = c.stock_id AND m.date <= c.date - 30
ASOF LEFT JOIN closes q ON q.stock_id = c.stock_id AND q.date <= c.date - 91
ASOF LEFT JOIN closes y ON y.stock_id = c.stock_id AND y.date <= c.date - 365
