-- The failures in each 24-hour window that starts at a multiple of six hours.
SELECT time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(hours_back) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status IS NULL) AS transport_errors,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       (transport_errors + client_errors + server_errors) / requests AS error_rate
FROM (SELECT DISTINCT request_id, requested_at, http_status, unnest([0, 6, 12, 18]) AS hours_back FROM api_responses)
GROUP BY window_start
