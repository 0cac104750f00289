WITH {hits}, {items}, {sightings}
SELECT
    (SELECT count(*) FROM (SELECT playlist_id FROM playlists UNION SELECT playlist_id FROM hits)) AS playlists,
    (SELECT count(*) FROM tracks) + (SELECT count(*) FROM new_tracks) AS tracks,
    (SELECT count(*) FROM playlist_tracks) + (SELECT count(*) FROM new_entries) AS entries,
    (SELECT count(artist_name) FROM (SELECT artist_name FROM tracks UNION SELECT artist_name FROM new_tracks))
        AS artists
