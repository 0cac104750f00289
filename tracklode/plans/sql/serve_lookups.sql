WITH {clean_tracks}, {built_artists},
probe AS (
    SELECT track_id, artist_name_clean FROM clean_tracks LEFT JOIN playlist_tracks USING (track_id)
    GROUP BY track_id, artist_name_clean ORDER BY count(playlist_id) DESC, track_id LIMIT 1
)
SELECT 'entries_by_track' AS lookup, playlist_id AS record_id, snapshot_date, position::BIGINT AS value
FROM playlist_tracks JOIN probe USING (track_id)
UNION ALL SELECT 'tracks_by_popularity', track_id, NULL, popularity FROM tracks WHERE popularity >= 70
UNION ALL SELECT 'artists_by_popularity', artist_id, NULL, popularity FROM built_artists WHERE popularity >= 70
UNION ALL SELECT 'artists_by_followers', artist_id, NULL, follower_count FROM built_artists WHERE follower_count >= 100000
UNION ALL SELECT 'artists_by_name', artist_id, NULL, total_tracks_scraped
FROM built_artists JOIN probe USING (artist_name_clean)
