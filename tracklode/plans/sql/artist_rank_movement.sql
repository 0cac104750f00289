WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS day_no,
        CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY playlist_appearances DESC, artist_name) AS INT)
            AS place
    FROM (
        SELECT snapshot_date, artist_name, count(DISTINCT playlist_id) AS playlist_appearances
        FROM playlist_tracks JOIN tracks USING (track_id) WHERE artist_name IS NOT NULL GROUP BY ALL
    )
)
SELECT r.snapshot_date, r.place, r.artist_name, r.playlist_appearances, p.place AS previous_place,
    p.place - r.place AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.artist_name = r.artist_name AND p.day_no = r.day_no - 1
WHERE r.place <= 20
