SELECT date_id, trade_date AS date, isodow(date)::INT AS day_of_week, rpad(dayname(date), 9, ' ') AS day_name,
       day(date)::INT AS day_of_month, month(date)::INT AS month, rpad(monthname(date), 9, ' ') AS month_name,
       quarter(date)::INT AS quarter, year(date)::INT AS year, isodow(date) > 5 AS is_weekend,
       (SELECT count(*) FROM fact_stock_prices_daily facts WHERE facts.date_id = days.date_id) AS stocks_traded
FROM {{calendar_days}} days
