SELECT added_by_id, count(*) AS additions, count(DISTINCT playlist_id) AS playlists,
    count(DISTINCT CAST(added_at AS DATE)) AS active_days, min(added_at) AS first_added_at, max(added_at)
        AS last_added_at,
    100 * avg(CAST(year(added_at) - release_year IN (0, 1, 2) AS INT)) AS fresh_pct
FROM (SELECT DISTINCT playlist_id, track_id, added_by_id, added_at FROM playlist_tracks)
LEFT JOIN tracks USING (track_id)
WHERE added_by_id IS NOT NULL AND added_at > TIMESTAMP '1970-01-01'
GROUP BY added_by_id
