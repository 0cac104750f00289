SELECT track_id, snapshot_date, popularity, lag(popularity) OVER days AS previous_popularity,
    lead(popularity) OVER days AS next_popularity
FROM popularity_readings WHERE popularity IS NOT NULL
WINDOW days AS (PARTITION BY track_id ORDER BY snapshot_date)
QUALIFY (popularity >= previous_popularity + 15 AND popularity >= next_popularity + 15)
    OR (popularity <= previous_popularity - 15 AND popularity <= next_popularity - 15)
