WITH {clean_tracks}, {built_artists}
SELECT * FROM built_artists
