WITH {hits}, {items}, {fetches},
latest AS (SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY run_ts DESC, hit_no DESC) = 1)
SELECT playlist_id, run_ts, coalesce(status, 'not_fetched') AS reason, coalesce(stop_offset, 0) AS resume_offset,
    follower_count
FROM latest LEFT JOIN fetches USING (run_ts, playlist_id)
WHERE status IS DISTINCT FROM 'complete'
