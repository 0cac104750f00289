WITH counted AS (
    SELECT snapshot_date, total_tracks, count(track_id) AS held
    FROM playlists LEFT JOIN playlist_tracks USING (playlist_id, snapshot_date)
    GROUP BY playlist_id, snapshot_date, total_tracks
)
SELECT snapshot_date, count(*) AS playlists, count(*) FILTER (held = 0) AS without_entries,
    count(*) FILTER (held > 0 AND held < total_tracks) AS partly_stored,
    100 * sum(if(held < total_tracks, held, total_tracks)) / nullif(sum(total_tracks), 0) AS covered_pct
FROM counted GROUP BY snapshot_date
