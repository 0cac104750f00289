observed_days AS (
    SELECT *, lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
    FROM (SELECT DISTINCT playlist_id, snapshot_date FROM playlist_tracks)
    WINDOW days AS (PARTITION BY playlist_id ORDER BY snapshot_date)
),
changes AS (
    SELECT playlist_id, track_id, day, bool_or(is_now) AS held_now, bool_or(NOT is_now) AS held_before
    FROM (
        SELECT playlist_id, track_id, snapshot_date AS day, true AS is_now
        FROM playlist_tracks JOIN observed_days USING (playlist_id, snapshot_date) WHERE previous_date IS NOT NULL
        UNION ALL
        SELECT playlist_id, track_id, next_date, false
        FROM playlist_tracks JOIN observed_days USING (playlist_id, snapshot_date) WHERE next_date IS NOT NULL
    )
    GROUP BY ALL
)
