earliest AS (
    SELECT artist_id, artist_name, artist_name_clean, first_seen_at, count(*) OVER artist AS total_tracks_scraped,
        max(last_updated_at) OVER artist AS last_updated_at
    FROM clean_tracks WHERE artist_id IS NOT NULL
    WINDOW artist AS (PARTITION BY artist_id)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY first_seen_at, track_id) = 1
),
latest AS (
    SELECT * EXCLUDE (artist_name) FROM artist_details
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY fetched_at DESC, genres DESC, popularity DESC, follower_count DESC, image_url DESC, artist_url DESC
    ) = 1
),
built_artists AS (
    SELECT artist_id, artist_name, artist_name_clean, genres, popularity, follower_count, image_url, artist_url,
        total_tracks_scraped, first_seen_at, last_updated_at
    FROM earliest LEFT JOIN latest USING (artist_id)
)
