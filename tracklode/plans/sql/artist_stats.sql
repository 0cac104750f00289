WITH {artists}
SELECT artist_name, playlist_appearances, unique_tracks, avg_popularity FROM artists
