WITH {hits}
SELECT run_ts, query_rank, result_pos, playlist_id, playlist_name, owner, follower_count, total_tracks, category
FROM hits
