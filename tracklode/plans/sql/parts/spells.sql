flagged AS (
    SELECT *, coalesce(lag(snapshot_date) OVER pair <> previous_date, true) AS opens
    FROM playlist_tracks JOIN observed_days USING (playlist_id, snapshot_date)
    WINDOW pair AS (PARTITION BY playlist_id, track_id ORDER BY snapshot_date)
),
spells AS (
    SELECT playlist_id, track_id, first_date, max(snapshot_date) AS last_date, count(*) AS snapshots,
        last(next_date ORDER BY snapshot_date) AS removed_date
    FROM (
        SELECT *, max(if(opens, snapshot_date, NULL)) OVER (PARTITION BY playlist_id, track_id ORDER BY snapshot_date)
            AS first_date
        FROM flagged
    )
    GROUP BY ALL
)
