SELECT endpoint, date_trunc('minute', called_at) AS minute_start, count(*) AS calls,
    count(*) FILTER (status_code IS NULL OR status_code >= 400) AS errors,
    count(*) FILTER (status_code = 429) AS throttled,
    avg(response_time_ms) AS avg_response_ms, max(response_time_ms) AS max_response_ms
FROM api_call_log GROUP BY ALL
