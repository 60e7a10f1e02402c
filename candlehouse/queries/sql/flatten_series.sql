SELECT id AS payload_id, * EXCLUDE (is_staged, id) FROM {{series_entries}} WHERE is_staged
