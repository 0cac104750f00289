WITH {artists}
SELECT *, 100 * top_appearances / nullif(all_appearances, 0) AS top_pct
FROM (
    SELECT count(*) FILTER (place <= 20) AS top_artists,
        CAST(coalesce(sum(playlist_appearances) FILTER (place <= 20), 0) AS BIGINT) AS top_appearances,
        CAST(coalesce(sum(playlist_appearances), 0) AS BIGINT) AS all_appearances
    FROM (SELECT *, row_number() OVER (ORDER BY playlist_appearances DESC) AS place FROM artists)
)
