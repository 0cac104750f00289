WITH {hits}, {items}, {sightings}
SELECT playlist_id, track_id, snapshot_date, ingested_at FROM playlist_tracks
UNION ALL
SELECT * FROM new_entries
