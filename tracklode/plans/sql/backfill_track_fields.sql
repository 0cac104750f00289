WITH {items},
donors AS (
    SELECT track_id, track FROM items
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_ts, playlist_id, item_pos) = 1
)
SELECT track_id,
    coalesce(artist_id, track ->> '$.artists[0].id') AS artist_id,
    coalesce(album_id, track ->> '$.album.id') AS album_id,
    coalesce(album_type, track ->> '$.album.album_type') AS album_type,
    coalesce(track_number, CAST(track ->> '$.track_number' AS INT)) AS track_number,
    coalesce(disc_number, CAST(track ->> '$.disc_number' AS INT)) AS disc_number,
    coalesce(is_local, CAST(track ->> '$.is_local' AS BOOLEAN)) AS is_local,
    coalesce(is_playable, CAST(track ->> '$.is_playable' AS BOOLEAN)) AS is_playable,
    coalesce(preview_url, track ->> '$.preview_url') AS preview_url,
    coalesce(isrc, track ->> '$.external_ids.isrc') AS isrc
FROM tracks LEFT JOIN donors USING (track_id)
