current_sets AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size, count(*) OVER (PARTITION BY track_id) AS holders
    FROM (
        SELECT playlist_id, track_id FROM playlist_tracks
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY playlist_id)
    )
),
set_overlaps AS (
    SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, a.size AS size_a, b.size AS size_b,
        count(*) AS shared_tracks, a.size + b.size - count(*) AS either_tracks
    FROM current_sets a JOIN current_sets b USING (track_id)
    GROUP BY 1, 2, 3, 4
)
