WITH {clean_tracks}
SELECT track_id, track_name_clean, artist_name_clean FROM clean_tracks
