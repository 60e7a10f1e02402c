SELECT feed, response_id, request_symbol, verdict FROM {{judged_responses}}
