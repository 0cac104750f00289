WITH {facts}
SELECT CAST(grouping(category, release_year, explicit) AS INT) AS level, category, release_year, explicit,
    count(*) AS entries, count(DISTINCT track_id) AS unique_tracks,
    avg(duration_ms) AS avg_duration_ms, avg(popularity) AS avg_popularity
FROM facts GROUP BY CUBE (category, release_year, explicit) HAVING count(*) > 0
