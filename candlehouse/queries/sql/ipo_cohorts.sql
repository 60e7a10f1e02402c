WITH ends AS (
    SELECT stock_id, arg_min(close_price, date_id) AS first_close, arg_max(close_price, date_id) AS last_close
    FROM fact_stock_prices_daily
    WHERE close_price > 0
    GROUP BY ALL
)
SELECT if(regexp_full_match(ipo_date, '\d{4}-\d\d-\d\d'), year(TRY_CAST(ipo_date AS DATE)), NULL)::INT AS ipo_year,
       count(*) AS companies, count(*) FILTER (is_active) AS active, count(first_close) AS priced,
       median((last_close - first_close) / first_close * 100) AS median_return_pct
FROM warehouse_profile_data LEFT JOIN ends USING (stock_id)
GROUP BY ALL
