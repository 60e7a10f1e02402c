-- The attributes in each overview that is accepted or merely too long.
SELECT response_id, request_symbol, fetched_at, verdict, body ->> '$.Symbol' AS symbol, body ->> '$.Name' AS name,
       body ->> '$.Sector' AS sector, body ->> '$.Exchange' AS exchange, body ->> '$.Industry' AS industry
FROM {{judged_responses}}
WHERE feed = 'overview' AND verdict IN ('accepted', 'too_long')
