SELECT category, e.snapshot_date, count(*) AS entries, count(popularity) AS rated_entries,
    avg(popularity) AS avg_popularity, avg(e.snapshot_date - r.snapshot_date) AS avg_reading_age_days
FROM (SELECT category, track_id, snapshot_date FROM playlist_tracks JOIN playlists USING (playlist_id, snapshot_date)) e
ASOF LEFT JOIN (SELECT * FROM popularity_readings WHERE popularity IS NOT NULL) r
    ON r.track_id = e.track_id AND e.snapshot_date >= r.snapshot_date
GROUP BY ALL
