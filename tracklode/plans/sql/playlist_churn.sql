WITH {observed_days}
SELECT d.playlist_id, snapshot_date, previous_date, count(*) FILTER (NOT held_before) AS added,
    count(*) FILTER (NOT held_now) AS removed, count(*) FILTER (held_now AND held_before) AS kept,
    avg(CAST(held_now <> held_before AS INT)) AS churn_rate
FROM observed_days d JOIN changes c ON c.playlist_id = d.playlist_id AND c.day = d.snapshot_date
GROUP BY ALL
