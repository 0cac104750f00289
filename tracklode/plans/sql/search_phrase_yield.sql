WITH {hits},
pages_per_phrase AS (
    SELECT query, count(*) AS pages, count(*) - count(list) AS unreadable_pages FROM search_lists GROUP BY query
)
SELECT query, pages, unreadable_pages, count(playlist_id) AS valid_hits, count(DISTINCT playlist_id) AS playlists,
    count(DISTINCT playlist_id) FILTER (finders = 1) AS exclusive_playlists,
    count(*) FILTER (last_of_day) AS snapshots_won
FROM pages_per_phrase
LEFT JOIN (SELECT *, count(DISTINCT query) OVER (PARTITION BY playlist_id) AS finders FROM hits) USING (query)
GROUP BY ALL
