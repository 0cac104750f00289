SELECT endpoint, date_trunc('minute', called_at) - to_minutes(back) AS window_start, count(*) AS calls,
    count(*) FILTER (status_code = 429) AS throttled, max(response_time_ms) AS max_response_ms,
    20 * count(*) FILTER (status_code = 429) >= count(*) AS alert
FROM (SELECT *, unnest(range(5)) AS back FROM api_call_log)
GROUP BY 1, 2
