WITH {hits}, {items},
counts AS (
    SELECT run_ts, playlist_id, count(hit_no) AS hits, count(page_offset) AS pages, count(list) AS readable_pages
    FROM (SELECT run_ts, playlist_id, hit_no FROM hits UNION ALL BY NAME SELECT * FROM track_lists)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN hits = 0 THEN 'unlisted' WHEN pages = 0 THEN 'not_fetched' WHEN readable_pages = 0 THEN 'unreadable'
        ELSE 'fetched' END AS state
FROM counts
