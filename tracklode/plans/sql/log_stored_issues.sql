WITH checked AS (
    SELECT 'track' AS record_type, track_id AS record_id, first_seen_at AS detected_at,
        unnest(['track_name', 'artist_name', 'album_name', 'release_year', 'duration_ms', 'popularity', 'explicit'])
            AS field_name,
        unnest([track_name IS NULL, artist_name IS NULL, album_name IS NULL, release_year IS NULL,
            duration_ms IS NULL, popularity IS NULL, explicit IS NULL]) AS missing
    FROM tracks
    UNION ALL
    SELECT 'playlist', playlist_id, ingested_at,
        unnest(['playlist_name', 'owner', 'follower_count', 'total_tracks', 'category']),
        unnest([playlist_name IS NULL, owner IS NULL, follower_count IS NULL, total_tracks IS NULL, category IS NULL])
    FROM playlists
)
SELECT row_number() OVER (ORDER BY detected_at, record_type, record_id, field_name) AS issue_id,
    record_type, record_id, field_name, 'missing_field' AS issue_type, detected_at
FROM checked WHERE missing
