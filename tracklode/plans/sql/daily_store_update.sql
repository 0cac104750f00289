WITH {hits}, {items}, {sightings},
readings AS (
    SELECT track_id, snapshot_date, popularity FROM popularity_readings
    UNION ALL
    SELECT track_id, snapshot_date, popularity
    FROM sightings ANTI JOIN popularity_readings USING (track_id, snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY track_id, snapshot_date ORDER BY run_ts, first_hit, item_pos) = 1
),
counts AS (
    SELECT track_id, snapshot_date, count(*) AS holders
    FROM (SELECT track_id, snapshot_date FROM playlist_tracks UNION ALL SELECT track_id, snapshot_date FROM new_entries)
    GROUP BY ALL
)
SELECT track_id, snapshot_date, popularity, coalesce(holders, 0)::INTEGER AS playlist_count
FROM readings FULL JOIN counts USING (track_id, snapshot_date)
