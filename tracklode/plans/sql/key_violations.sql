WITH key_parts AS (
    SELECT 'search_pages' AS table_name, [epoch_us(run_ts)::VARCHAR, query_rank::VARCHAR] AS parts FROM search_pages
    UNION ALL SELECT 'track_pages', [epoch_us(run_ts)::VARCHAR, playlist_id, page_offset::VARCHAR] FROM track_pages
    UNION ALL SELECT 'playlists', [playlist_id, snapshot_date::VARCHAR] FROM playlists
    UNION ALL SELECT 'tracks', [track_id] FROM tracks
    UNION ALL SELECT 'playlist_tracks', [playlist_id, track_id, snapshot_date::VARCHAR] FROM playlist_tracks
    UNION ALL SELECT 'track_sources', [track_id, source_type, source_id] FROM track_sources
    UNION ALL SELECT 'popularity_readings', [track_id, snapshot_date::VARCHAR] FROM popularity_readings
    UNION ALL SELECT 'artist_details', [artist_id] FROM artist_details
    UNION ALL SELECT 'album_details', [album_id] FROM album_details
    UNION ALL SELECT 'api_call_log', [call_id::VARCHAR] FROM api_call_log
)
SELECT table_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_value,
    if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS violation, row_count
FROM (SELECT table_name, parts, count(*) AS row_count FROM key_parts GROUP BY ALL)
WHERE row_count > 1 OR list_count(parts) < len(parts)
