WITH {current_sets},
baskets AS (
    SELECT playlist_id, artist_id, count(DISTINCT playlist_id) OVER () AS total,
        count(*) OVER (PARTITION BY artist_id) / count(DISTINCT playlist_id) OVER () AS own
    FROM (SELECT DISTINCT playlist_id, artist_id FROM current_sets JOIN tracks USING (track_id)
        WHERE artist_id IS NOT NULL)
),
pairs AS (
    SELECT playlist_id, a.total, a.artist_id AS artist_a, b.artist_id AS artist_b, CAST(NULL AS VARCHAR) AS artist_c,
        a.own * b.own AS expected
    FROM baskets a JOIN baskets b USING (playlist_id) WHERE a.artist_id < b.artist_id
    QUALIFY count(*) OVER (PARTITION BY a.artist_id, b.artist_id) >= 10
),
triples AS (
    SELECT playlist_id, pairs.total, artist_a, artist_b, artist_id, expected * own
    FROM pairs JOIN baskets USING (playlist_id) WHERE artist_b < artist_id
)
SELECT artist_a, artist_b, artist_c, count(*) AS playlists, count(*) / min(total) AS support,
    count(*) / min(total) / min(expected) AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY ALL HAVING count(*) >= 10
