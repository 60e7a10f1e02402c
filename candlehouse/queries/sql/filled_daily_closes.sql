WITH facts AS {{dated_facts}}, days AS (
    SELECT stock_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM facts
    GROUP BY stock_id
)
SELECT days.*, known.close_price, known.date AS source_date,
       EXISTS (SELECT * FROM facts WHERE facts.stock_id = days.stock_id AND facts.date = days.date) AS has_fact
FROM days
ASOF LEFT JOIN (SELECT * FROM facts WHERE close_price IS NOT NULL) known
  ON known.stock_id = days.stock_id AND known.date <= days.date
