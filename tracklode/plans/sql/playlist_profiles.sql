SELECT playlist_id, snapshot_date, count(*) AS entries, sum(duration_ms) / 60000 AS total_minutes,
    median(duration_ms::DOUBLE) AS median_duration_ms, avg(popularity) AS avg_popularity,
    100 * avg(CAST(explicit AS INT)) AS explicit_pct, count(DISTINCT artist_name) AS artists,
    100 * max(artist_entries) / nullif(count(artist_name), 0) AS top_artist_pct
FROM (
    SELECT *, count(artist_name) OVER (PARTITION BY playlist_id, snapshot_date, artist_name) AS artist_entries
    FROM playlist_tracks LEFT JOIN tracks USING (track_id)
)
GROUP BY ALL
