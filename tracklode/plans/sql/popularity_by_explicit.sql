SELECT explicit, count(*) AS track_count, count(popularity) AS rated_tracks, avg(popularity) AS avg_popularity,
    stddev_samp(popularity) AS stddev_popularity
FROM tracks GROUP BY explicit
