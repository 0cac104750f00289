WITH {current_sets},
pairs AS (
    SELECT a.track_id, b.track_id AS companion_id, a.holders AS own, b.holders AS other, count(*) AS shared_playlists
    FROM current_sets a JOIN current_sets b USING (playlist_id)
    WHERE a.track_id <> b.track_id AND a.holders >= 3 AND b.holders >= 3
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT track_id,
    CAST(row_number() OVER (PARTITION BY track_id ORDER BY shared_playlists DESC, other, companion_id) AS INT) AS place,
    companion_id, shared_playlists, shared_playlists / sqrt(own * other) AS cosine
FROM pairs
QUALIFY place <= 10
