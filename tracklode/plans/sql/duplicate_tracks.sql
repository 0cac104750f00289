WITH {clean_tracks}
SELECT track_name_clean, artist_name_clean, min(track_id) AS canonical_track_id, count(*) AS track_count,
    list(track_id ORDER BY track_id) AS track_ids
FROM clean_tracks WHERE track_name_clean <> '' AND artist_name_clean <> ''
GROUP BY ALL HAVING count(*) > 1
