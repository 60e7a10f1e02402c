SELECT stock_id, bars.* EXCLUDE (symbol) FROM {{refreshed_bars}} bars JOIN dim_profile_data USING (symbol)
