WITH RECURSIVE {current_sets}, {families}
SELECT artist_name, count(DISTINCT playlist_id) AS playlists, count(DISTINCT family_id) AS independent_playlists
FROM playlist_tracks JOIN tracks USING (track_id) JOIN families USING (playlist_id)
GROUP BY artist_name
