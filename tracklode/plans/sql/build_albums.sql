WITH earliest AS (
    SELECT * EXCLUDE (popularity) FROM tracks WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY first_seen_at, track_id) = 1
),
latest AS (
    SELECT album_id, total_tracks, label, popularity, album_url, release_date AS raw_date FROM album_details
    QUALIFY row_number() OVER (
        PARTITION BY album_id
        ORDER BY fetched_at DESC, total_tracks DESC, label DESC, popularity DESC, album_url DESC, release_date DESC
    ) = 1
)
SELECT album_id, album_name, album_type, {parsed_date} AS release_date, release_year, total_tracks, label,
    artist_id, artist_name, popularity, album_url, first_seen_at
FROM earliest LEFT JOIN latest USING (album_id)
