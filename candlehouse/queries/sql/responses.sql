-- The three feeds as one table.
SELECT 'overview' AS feed, * FROM overview_responses
UNION ALL SELECT 'listing', * FROM listing_responses
UNION ALL SELECT 'series', * FROM series_responses
