WITH {facts}
SELECT *, avg_seconds - min(avg_seconds) OVER () AS gap_seconds
FROM (SELECT category, count(*) AS entries, avg(duration_ms) / 1000 AS avg_seconds FROM facts GROUP BY category)
