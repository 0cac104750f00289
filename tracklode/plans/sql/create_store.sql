SELECT 'playlists' AS table_name, 13 AS column_count, count(*) AS row_count FROM playlists
UNION ALL SELECT 'tracks', 23, count(*) FROM tracks
UNION ALL SELECT 'playlist_tracks', 9, count(*) FROM playlist_tracks
UNION ALL SELECT 'artists', 11, 0
UNION ALL SELECT 'albums', 12, 0
UNION ALL SELECT 'track_sources', 5, count(*) FROM track_sources
UNION ALL SELECT 'data_quality_issues', 7, 0
UNION ALL SELECT 'api_call_log', 7, count(*) FROM api_call_log
UNION ALL SELECT 'track_popularity_history', 4, count(*) FROM popularity_readings
UNION ALL SELECT 'track_stats', 8, count(*) FROM tracks
UNION ALL SELECT 'category_stats', 5, count(*) FROM (SELECT DISTINCT category FROM playlists)
