SELECT *, CAST(sum(new_tracks) OVER (ORDER BY day) AS BIGINT) AS total_tracks,
    CAST(sum(new_entries) OVER (ORDER BY day) AS BIGINT) AS total_entries
FROM (
    SELECT day, count(*) FILTER (is_track) AS new_tracks, count(*) FILTER (NOT is_track) AS new_entries
    FROM (
        SELECT CAST(first_seen_at AS DATE) AS day, true AS is_track FROM tracks
        UNION ALL SELECT snapshot_date, false FROM playlist_tracks
    )
    GROUP BY day
)
