WITH {hits},
latest AS (
    SELECT *, min(hit_no) OVER playlist AS first_hit, count(*) OVER playlist AS hit_count
    FROM hits WHERE result_pos < 50
    WINDOW playlist AS (PARTITION BY run_ts, playlist_id)
    QUALIFY hit_no = max(hit_no) OVER playlist
)
SELECT run_ts, playlist_id, CAST(row_number() OVER (PARTITION BY run_ts ORDER BY first_hit) AS INT) AS fetch_rank,
    category, playlist_name, follower_count, hit_count
FROM latest
QUALIFY fetch_rank <= 200
