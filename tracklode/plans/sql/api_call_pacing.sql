WITH paced AS (
    SELECT *, micros - lag(micros) OVER (ORDER BY micros, call_id) < 150000 AS soon,
        count(*) OVER (ORDER BY micros RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT *, epoch_us(called_at) AS micros FROM api_call_log)
)
SELECT date_trunc('hour', called_at) AS hour_start, count(*) AS calls, count(*) FILTER (soon) AS too_soon,
    count(*) FILTER (soon AND status_code = 429) AS too_soon_throttled, max(recent) AS peak_calls_30s
FROM paced GROUP BY ALL
