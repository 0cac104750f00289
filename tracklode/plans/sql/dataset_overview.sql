SELECT count(*) AS tracks, (SELECT count(DISTINCT playlist_id) FROM playlists) AS playlists,
    (SELECT count(*) FROM playlist_tracks) AS entries, count(DISTINCT artist_name) AS artists
FROM tracks
