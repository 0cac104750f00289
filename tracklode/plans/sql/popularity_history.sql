SELECT track_id, snapshot_date, popularity, coalesce(holders, 0) AS playlist_count,
    popularity - lag(popularity IGNORE NULLS) OVER (PARTITION BY track_id ORDER BY snapshot_date) AS popularity_change
FROM popularity_readings
FULL JOIN (SELECT track_id, snapshot_date, count(*) AS holders FROM playlist_tracks GROUP BY ALL)
    USING (track_id, snapshot_date)
