WITH staged AS (
    SELECT unnest(['created', 'kept']) AS stage, * FROM playlist_tracks
    WHERE snapshot_date < (SELECT max(snapshot_date) FROM playlist_tracks)
    UNION ALL
    SELECT 'refreshed', * FROM playlist_tracks
)
SELECT stage, track_id, count(DISTINCT playlist_id) AS playlist_appearances, max(snapshot_date) AS last_seen_in_playlist
FROM (SELECT unnest(['created', 'kept', 'refreshed']) AS stage, track_id FROM tracks)
LEFT JOIN staged USING (stage, track_id)
GROUP BY ALL
