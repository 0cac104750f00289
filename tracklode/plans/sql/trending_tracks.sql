WITH {observed_days},
moves AS (
    SELECT day, track_id, count(*) FILTER (NOT held_before) AS adds, count(*) FILTER (NOT held_now) AS drops
    FROM changes GROUP BY ALL
)
SELECT day AS snapshot_date,
    CAST(row_number() OVER (PARTITION BY day ORDER BY adds - drops DESC, track_id) AS INT) AS place,
    track_id, track_name, artist_name, adds, drops, adds - drops AS net_adds
FROM moves LEFT JOIN tracks USING (track_id)
WHERE adds > drops
QUALIFY place <= 20
