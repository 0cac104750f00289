SELECT playlist_id, snapshot_date, playlist_name, category, follower_count, total_tracks,
    min(snapshot_date) OVER playlist AS first_date, count(*) OVER playlist AS snapshots,
    max(follower_count) OVER playlist AS peak_followers
FROM playlists
WINDOW playlist AS (PARTITION BY playlist_id)
QUALIFY snapshot_date = max(snapshot_date) OVER playlist
