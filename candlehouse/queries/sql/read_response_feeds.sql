SELECT * EXCLUDE (raw_json), strlen(raw_json) AS body_bytes, sha256(raw_json) AS body_sha256 FROM {{responses}}
