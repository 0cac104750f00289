WITH {hits}
SELECT playlist_id, snapshot_date, playlist_name, owner, follower_count, total_tracks, category, data_source,
    ingested_at
FROM playlists ANTI JOIN hits USING (playlist_id, snapshot_date)
UNION ALL
SELECT playlist_id, snapshot_date, playlist_name, owner, follower_count, total_tracks, category, 'fast_collection',
    run_ts
FROM hits WHERE last_of_day
