WITH {artists}
SELECT pair, artists, CASE WHEN isfinite(r) THEN r END AS pearson
FROM (
    SELECT 'variety_reach' AS pair, count(*) AS artists, corr(unique_tracks, playlist_appearances) AS r FROM artists
    UNION ALL SELECT 'popularity_reach', count(avg_popularity), corr(avg_popularity, playlist_appearances) FROM artists
    UNION ALL SELECT 'variety_popularity', count(avg_popularity), corr(unique_tracks, avg_popularity) FROM artists
)
