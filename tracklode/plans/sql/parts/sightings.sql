sightings AS (
    SELECT * FROM items
    JOIN (SELECT run_ts, playlist_id, min(hit_no) AS first_hit FROM hits GROUP BY ALL) USING (run_ts, playlist_id)
),
new_tracks AS (
    SELECT *, run_ts AS first_seen_at FROM sightings
    WHERE track_id NOT IN (SELECT track_id FROM tracks)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_ts, first_hit, item_pos) = 1
),
new_entries AS (
    SELECT playlist_id, track_id, snapshot_date, min(run_ts) AS ingested_at
    FROM sightings ANTI JOIN playlist_tracks USING (playlist_id, track_id, snapshot_date)
    GROUP BY ALL
)
