WITH {clean_tracks},
genres AS (
    SELECT artist_id, genres FROM artist_details
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, genres DESC) = 1
),
dates AS (
    SELECT album_id, release_date AS raw_date FROM album_details
    QUALIFY row_number() OVER (
        PARTITION BY album_id
        ORDER BY fetched_at DESC, total_tracks DESC, label DESC, popularity DESC, album_url DESC, release_date DESC
    ) = 1
)
SELECT track_id, track_name_clean, artist_name_clean, genres AS artist_genres, {parsed_date} AS release_date
FROM clean_tracks LEFT JOIN genres USING (artist_id) LEFT JOIN dates USING (album_id)
