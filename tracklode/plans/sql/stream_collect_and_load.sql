WITH {hits}, {items}, {sightings}
SELECT day, count(*) FILTER (kind = 'playlist') AS playlists, count(*) FILTER (kind = 'entry') AS entries,
    count(*) FILTER (kind = 'track') AS new_tracks
FROM (
    SELECT snapshot_date AS day, 'playlist' AS kind
    FROM (SELECT playlist_id, snapshot_date FROM playlists UNION SELECT playlist_id, snapshot_date FROM hits)
    UNION ALL SELECT snapshot_date, 'entry' FROM playlist_tracks
    UNION ALL SELECT snapshot_date, 'entry' FROM new_entries
    UNION ALL SELECT CAST(first_seen_at AS DATE), 'track' FROM tracks
    UNION ALL SELECT CAST(first_seen_at AS DATE), 'track' FROM new_tracks
)
GROUP BY day
