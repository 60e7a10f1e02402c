-- The attributes in each listing that is accepted or merely too long.
SELECT response_id, request_symbol, fetched_at, verdict, body ->> '$[0].ipoDate' AS ipo_date,
       CASE WHEN json_type(body, '$[0].isActivelyTrading') = 'BOOLEAN'
            THEN (body ->> '$[0].isActivelyTrading') = 'true' END AS is_active
FROM {{judged_responses}}
WHERE feed = 'listing' AND verdict IN ('accepted', 'too_long')
