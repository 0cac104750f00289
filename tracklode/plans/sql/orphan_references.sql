WITH relations AS (
    SELECT 'entry_playlist' AS relation, count(*) AS checked_rows, count(*) - count(p.playlist_id) AS orphan_rows,
        count(DISTINCT (playlist_id, snapshot_date)) FILTER (p.playlist_id IS NULL) AS orphan_keys
    FROM playlist_tracks LEFT JOIN playlists p USING (playlist_id, snapshot_date)
    UNION ALL
    SELECT 'entry_track', count(*), count(*) - count(t.track_id), count(DISTINCT track_id) FILTER (t.track_id IS NULL)
    FROM playlist_tracks LEFT JOIN tracks t USING (track_id)
    UNION ALL
    SELECT 'source_track', count(*), count(*) - count(t.track_id), count(DISTINCT track_id) FILTER (t.track_id IS NULL)
    FROM track_sources LEFT JOIN tracks t USING (track_id)
    UNION ALL
    SELECT 'reading_track', count(*), count(*) - count(t.track_id), count(DISTINCT track_id) FILTER (t.track_id IS NULL)
    FROM popularity_readings LEFT JOIN tracks t USING (track_id)
    UNION ALL
    SELECT 'track_artist', count(artist_id), count(artist_id) - count(d.artist_id),
        count(DISTINCT artist_id) FILTER (d.artist_id IS NULL)
    FROM tracks LEFT JOIN (SELECT DISTINCT artist_id FROM artist_details) d USING (artist_id)
    UNION ALL
    SELECT 'track_album', count(album_id), count(album_id) - count(d.album_id),
        count(DISTINCT album_id) FILTER (d.album_id IS NULL)
    FROM tracks LEFT JOIN (SELECT DISTINCT album_id FROM album_details) d USING (album_id)
)
SELECT * FROM relations
