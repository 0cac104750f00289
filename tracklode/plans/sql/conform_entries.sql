SELECT playlist_id, track_id, snapshot_date, CAST(NULL AS VARCHAR) AS playlist_name, CAST(NULL AS INT) AS position,
    CAST(NULL AS TIMESTAMP) AS added_at, CAST(NULL AS VARCHAR) AS added_by_id, false AS is_removed,
    TIMESTAMP '2025-12-01 06:00:00' AS ingested_at
FROM playlist_tracks
