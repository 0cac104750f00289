clean_tracks AS (
    SELECT * EXCLUDE (cleaned), cleaned[1] AS track_name_clean, cleaned[2] AS artist_name_clean
    FROM (
        SELECT *, [
            trim(regexp_replace(
                regexp_replace(
                    lower(regexp_replace(coalesce(text, ''), '([\p{Lu}\p{Ll}])Σ($|\P{L})', '\1ς\2', 'g')),
                    '[^\p{L}\p{N}_\p{Z}\t-\r\x1C-\x1F\x85]', '', 'g'
                ),
                '[\p{Z}\t-\r\x1C-\x1F\x85]+', ' ', 'g'
            ))
            FOR text IN [track_name, artist_name]
        ] AS cleaned
        FROM tracks
    )
)
