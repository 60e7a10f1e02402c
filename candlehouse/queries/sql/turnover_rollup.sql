WITH totals AS (
    SELECT (date_id // 10000)::INT AS year,
           (3 - grouping(exchange) - grouping(sector) - grouping(industry))::INT AS depth, exchange, sector, industry,
           count(DISTINCT stock_id) AS stocks, sum(trade_volume)::BIGINT AS total_volume,
           sum((open_price + high_price + low_price + close_price) / 4 * trade_volume) AS turnover
    FROM fact_stock_prices_daily JOIN warehouse_profile_data USING (stock_id)
    WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 AND trade_volume > 0
    GROUP BY year, ROLLUP (exchange, sector, industry)
)
SELECT *, turnover / sum(turnover) OVER (PARTITION BY year, depth) AS share_of_year FROM totals
