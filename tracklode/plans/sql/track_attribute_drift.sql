WITH {items},
latest AS (
    SELECT * FROM items
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_ts DESC, playlist_id DESC, item_pos DESC) = 1
)
SELECT track_id, t.track_name AS stored_name, l.track_name AS landed_name, t.popularity AS stored_popularity,
    l.popularity AS landed_popularity, run_ts AS seen_at
FROM tracks t JOIN latest l USING (track_id)
WHERE t.track_name IS DISTINCT FROM l.track_name OR t.popularity IS DISTINCT FROM l.popularity
