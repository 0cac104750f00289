fetches AS (
    SELECT run_ts, playlist_id,
        CASE WHEN bool_or(len(r.list) < 100) THEN 'complete'
            WHEN bool_or(r.page_offset IS NOT NULL AND r.list IS NULL) THEN 'failed'
            ELSE 'missing_page' END AS status,
        CAST(100 * count(*) FILTER (len(r.list) >= 100) AS INT) AS stop_offset,
        count(r.list) AS pages_used, CAST(coalesce(sum(len(r.list)), 0) AS BIGINT) AS raw_items,
        count(*) - count(r.list) AS pages_ignored
    FROM track_lists LEFT JOIN reached_pages r USING (run_ts, playlist_id, page_offset)
    GROUP BY run_ts, playlist_id
)
