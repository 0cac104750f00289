WITH {current_sets}
SELECT playlist_a, playlist_b, size_a, size_b, shared_tracks, shared_tracks / either_tracks AS jaccard
FROM set_overlaps WHERE playlist_a < playlist_b AND 5 * shared_tracks >= 4 * either_tracks
