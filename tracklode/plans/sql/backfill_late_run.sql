WITH {hits}, {items}, {sightings}
SELECT track_id, track_name, popularity, first_seen_at FROM new_tracks
