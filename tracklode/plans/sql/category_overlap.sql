WITH repertoires AS (
    SELECT category, list(DISTINCT track_id) AS ids
    FROM playlist_tracks JOIN playlists USING (playlist_id, snapshot_date) GROUP BY category
)
SELECT *, shared_tracks / (tracks_a + tracks_b - shared_tracks) AS jaccard
FROM (
    SELECT a.category AS category_a, b.category AS category_b, len(a.ids) AS tracks_a, len(b.ids) AS tracks_b,
        len(list_intersect(a.ids, b.ids)) AS shared_tracks
    FROM repertoires a JOIN repertoires b ON a.category < b.category
)
