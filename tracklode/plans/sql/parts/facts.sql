facts AS (
    SELECT e.playlist_id, e.snapshot_date, p.category, p.follower_count, t.*
    FROM playlist_tracks e
    JOIN playlists p USING (playlist_id, snapshot_date)
    JOIN tracks t ON t.track_id = e.track_id
)
