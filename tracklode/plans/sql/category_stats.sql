WITH heard AS (
    SELECT category, count(DISTINCT track_id) AS track_count, avg(duration_ms) AS avg_duration,
        avg(popularity) AS avg_popularity
    FROM playlist_tracks JOIN playlists USING (playlist_id) LEFT JOIN tracks USING (track_id)
    GROUP BY category
),
listed AS (SELECT category, count(DISTINCT playlist_id) AS playlist_count FROM playlists GROUP BY category)
SELECT listed.*, coalesce(track_count, 0) AS unique_tracks, avg_duration, avg_popularity
FROM listed LEFT JOIN heard ON heard.category IS NOT DISTINCT FROM listed.category
