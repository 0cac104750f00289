WITH {facts},
chosen AS (
    SELECT category, track_id, artist_name, count(DISTINCT playlist_id) AS playlists, duration_ms
    FROM facts WHERE category IS NOT NULL AND duration_ms > 0 GROUP BY ALL
),
one_per_artist AS (
    SELECT * FROM chosen
        QUALIFY row_number() OVER (PARTITION BY category, artist_name ORDER BY playlists DESC, track_id) = 1
)
SELECT category, CAST(row_number() OVER mix AS INT) AS slot, track_id, artist_name, playlists, duration_ms,
    CAST(sum(duration_ms) OVER mix - duration_ms AS BIGINT) AS starts_at_ms
FROM one_per_artist
WINDOW mix AS (PARTITION BY category ORDER BY playlists DESC, track_id)
QUALIFY sum(duration_ms) OVER mix <= 3600000
