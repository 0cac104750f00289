WITH {facts},
chosen AS (
    SELECT category, track_id, track_name, artist_name, count(*) AS playlists,
        CAST(coalesce(sum(followers), 0) AS BIGINT) AS follower_reach
    FROM (
        SELECT category, track_id, track_name, artist_name, playlist_id, max(follower_count) AS followers
        FROM facts GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT category,
    CAST(row_number() OVER (PARTITION BY category ORDER BY playlists DESC, follower_reach DESC, track_id) AS INT)
        AS place,
    * EXCLUDE (category)
FROM chosen
QUALIFY place <= 20
