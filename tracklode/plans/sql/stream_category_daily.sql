WITH {facts}
SELECT category, snapshot_date, count(*) AS entries, count(*) FILTER (explicit) AS explicit_entries,
    avg(duration_ms) AS avg_duration_ms, avg(popularity) AS avg_popularity
FROM facts GROUP BY ALL
