WITH flagged AS (
    SELECT *, called_at > lag(called_at) OVER (PARTITION BY endpoint ORDER BY called_at) + INTERVAL 10 SECONDS AS opens
    FROM api_call_log WHERE status_code = 429
)
SELECT endpoint, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS throttled_calls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY endpoint ORDER BY called_at) AS episode FROM flagged)
GROUP BY endpoint, episode
