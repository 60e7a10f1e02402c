SELECT body ->> '$.Symbol' AS symbol, nullif(nullif(upper(trim(body ->> '$.Sector', ' ')), ''), 'NONE') AS sector,
       CASE WHEN sector IS NULL THEN 'unlabelled' WHEN sha256(symbol) < '3' THEN 'test' ELSE 'train' END AS usage
FROM {{judged_responses}}
WHERE feed = 'overview' AND verdict IN ('accepted', 'too_long')
  AND json_type(body, '$.Description') = 'VARCHAR' AND (body ->> '$.Description') <> ''
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY response_id) = 1
