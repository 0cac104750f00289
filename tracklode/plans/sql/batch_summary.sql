WITH {items}
SELECT run_ts, (SELECT count(*) FROM all_items a WHERE a.run_ts = runs.run_ts) AS raw_items,
    count(track_id) AS rows_offered, count(DISTINCT track_id) AS unique_tracks, count(DISTINCT playlist_id) AS playlists
FROM (SELECT DISTINCT run_ts FROM track_pages) runs LEFT JOIN items USING (run_ts)
GROUP BY run_ts
