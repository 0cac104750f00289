WITH {items}
SELECT run_ts, playlist_id, item_pos, track_id, track_name, artist_name, album_name, release_year, duration_ms,
    popularity, explicit
FROM items
