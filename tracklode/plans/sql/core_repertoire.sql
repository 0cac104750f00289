WITH RECURSIVE links AS (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks),
peeling(playlist_id, track_id, settled) AS (
    SELECT *, false FROM links
    UNION ALL
    SELECT playlist_id, track_id, bool_and(holds) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY playlist_id), count(*) OVER (PARTITION BY track_id)) >= 5 AS holds
        FROM peeling WHERE NOT settled
    )
    QUALIFY holds
),
ends AS (
    SELECT unnest(['playlist', 'track']) AS node_type, unnest([playlist_id, track_id]) AS node_id, settled
    FROM links LEFT JOIN (SELECT * FROM peeling WHERE settled) USING (playlist_id, track_id)
)
SELECT node_type, node_id, count(settled) AS core_links, count(*) AS all_links
FROM ends GROUP BY ALL HAVING count(settled) > 0
