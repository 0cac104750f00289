WITH RECURSIVE {clean_tracks},
links AS (
    SELECT a.track_id AS one, b.track_id AS other FROM tracks a JOIN tracks b USING (isrc) WHERE isrc <> ''
    UNION
    SELECT a.track_id, b.track_id FROM clean_tracks a JOIN clean_tracks b USING (track_name_clean, artist_name_clean)
    WHERE track_name_clean <> '' AND artist_name_clean NOT IN ('', 'unknown')
),
reachable(track_id, member) AS (
    SELECT track_id, track_id FROM tracks
    UNION
    SELECT track_id, other FROM reachable JOIN links ON one = member
)
SELECT track_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY track_id
