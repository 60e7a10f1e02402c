WITH bars AS (
    SELECT *, stock_id AS series, date_id AS step FROM {{load_price_facts_without_ids}}
), published AS (
    SELECT * EXCLUDE (stock_price_id, prev_close) FROM {{rebuild_fact_measures}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_new) FROM {{measured_bars}} WHERE is_new
)
SELECT * EXCLUDE (is_new, trade_date), trade_date AS date
FROM published JOIN {{load_profile_dimension}} USING (stock_id) JOIN {{calendar_days}} USING (date_id)
