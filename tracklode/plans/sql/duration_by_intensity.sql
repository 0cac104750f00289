WITH {facts}
SELECT
    CASE WHEN category IN ('HIIT', 'strength') THEN 'high' WHEN category IN ('yoga', 'stretching') THEN 'low'
        ELSE 'other' END AS intensity,
    count(*) AS entries, count(DISTINCT playlist_id) AS playlists, avg(duration_ms) / 1000 AS avg_seconds
FROM facts GROUP BY ALL
