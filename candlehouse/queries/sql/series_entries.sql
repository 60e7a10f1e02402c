-- The typed entries of all series bodies: the staged ones by staging id, and the captured ones by response id.
WITH bodies AS (
    SELECT true AS is_staged, id, raw_json FROM staging_stock_data
    UNION SELECT false, response_id, CASE WHEN json_valid(raw_json) THEN raw_json END FROM series_responses
), documents AS (
    SELECT is_staged, id, raw_json ->> '$."Meta Data"."2. Symbol"' AS symbol,
           json_keys(raw_json, '$."Time Series (Daily)"') AS entry_names,
           json_extract(raw_json, '$."Time Series (Daily)".*') AS entry_values
    FROM bodies
), entries AS (
    SELECT is_staged, id, symbol, unnest(entry_names) AS date_text, unnest(entry_values) AS bar FROM documents
), texts AS (
    SELECT *, trim(bar ->> '$."5. volume"', ' ') AS volume,
           [CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN price::DOUBLE END
            FOR price IN json_extract_string(bar, ['$."1. open"', '$."2. high"', '$."3. low"', '$."4. close"'])
           ] AS prices
    FROM entries
)
SELECT is_staged, id, date_text, symbol,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(date_text AS DATE) END AS trade_date,
       prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
       CASE WHEN regexp_full_match(volume, '[+-]?\d+(\.\d*)?')
            THEN TRY_CAST(split_part(volume, '.', 1) AS BIGINT) END AS trade_volume
FROM texts
