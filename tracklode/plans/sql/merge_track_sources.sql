WITH offered AS (
    SELECT track_id, 'playlist' AS source_type, playlist_id AS source_id, p.playlist_name, e.ingested_at
    FROM playlist_tracks e LEFT JOIN playlists p USING (playlist_id, snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY snapshot_date) = 1
)
SELECT track_id, source_type, source_id, source_name, discovered_at FROM track_sources
UNION ALL
SELECT * FROM offered ANTI JOIN track_sources USING (track_id, source_type, source_id)
