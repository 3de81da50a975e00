-- The document stored last.
SELECT id, endpoint, payload FROM raw_api_payloads WHERE id = (SELECT max(id) FROM raw_api_payloads)
