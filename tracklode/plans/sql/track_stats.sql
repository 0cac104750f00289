SELECT track_id, track_name, artist_name, popularity,
    (SELECT count(DISTINCT playlist_id) FROM playlist_tracks e WHERE e.track_id = t.track_id) AS playlist_appearances,
    (SELECT count(DISTINCT source_type) FROM track_sources s WHERE s.track_id = t.track_id) AS source_diversity,
    first_seen_at AS first_discovered,
    (SELECT max(snapshot_date) FROM playlist_tracks e WHERE e.track_id = t.track_id) AS last_seen_in_playlist
FROM tracks t
