reachable(playlist_id, member) AS (
    SELECT DISTINCT playlist_id, playlist_id FROM playlist_tracks
    UNION
    SELECT playlist_id, playlist_b FROM reachable
    JOIN set_overlaps ON playlist_a = member AND 5 * shared_tracks >= 4 * either_tracks
),
families AS (
    SELECT playlist_id, first(member ORDER BY first_date, member) AS family_id, count(*) AS family_size
    FROM reachable
    JOIN (SELECT playlist_id AS member, min(snapshot_date) AS first_date FROM playlist_tracks GROUP BY ALL)
        USING (member)
    GROUP BY playlist_id
)
