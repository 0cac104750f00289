WITH {facts},
named AS (SELECT * FROM facts WHERE category IS NOT NULL AND artist_name IS NOT NULL),
counts AS (
    SELECT *, (SELECT count(DISTINCT playlist_id) FROM named) AS total
    FROM (SELECT artist_name, category, count(DISTINCT playlist_id) AS shared_playlists FROM named GROUP BY ALL)
    JOIN (SELECT artist_name, count(DISTINCT playlist_id) AS artist_playlists FROM named GROUP BY ALL)
        USING (artist_name)
    JOIN (SELECT category, count(DISTINCT playlist_id) AS category_playlists FROM named GROUP BY ALL) USING (category)
)
SELECT artist_name, category, shared_playlists, artist_playlists, category_playlists,
    shared_playlists * total / (artist_playlists * category_playlists) AS lift
FROM counts
WHERE shared_playlists >= 5 AND shared_playlists * total >= 2 * artist_playlists * category_playlists
