artists AS (
    SELECT artist_name, count(DISTINCT playlist_id) AS playlist_appearances,
        count(DISTINCT track_id) AS unique_tracks, avg(popularity) AS avg_popularity,
        sum(popularity) AS popularity_sum, count(popularity) AS rated
    FROM playlist_tracks JOIN tracks USING (track_id)
    GROUP BY artist_name
)
