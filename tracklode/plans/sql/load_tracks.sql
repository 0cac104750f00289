WITH {hits}, {items}, {sightings}
SELECT track_id, track_name, artist_name, album_name, release_year, duration_ms, popularity, explicit, first_seen_at
FROM (SELECT * FROM tracks UNION ALL BY NAME SELECT * FROM new_tracks)
