SELECT *, (last_followers::DOUBLE - first_followers) / (last_date - first_date) AS gain_per_day,
    100 * (last_followers::DOUBLE - first_followers) / nullif(first_followers, 0) AS growth_pct
FROM (
    SELECT playlist_id, last(category ORDER BY snapshot_date) AS category,
        min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        first(follower_count ORDER BY snapshot_date) AS first_followers,
        last(follower_count ORDER BY snapshot_date) AS last_followers
    FROM playlists WHERE follower_count IS NOT NULL
    GROUP BY playlist_id HAVING count(*) > 1
)
