search_lists AS (
    SELECT DISTINCT run_ts, query, query_rank,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.playlists.items') = 'ARRAY' THEN json_extract(body, '$.playlists.items[*]') END
        END AS list
    FROM search_pages
),
all_hits AS (
    SELECT *, CAST(run_ts AS DATE) AS snapshot_date, nullif(hit ->> '$.id', '') AS playlist_id,
        nullif(hit ->> '$.id', '') IS NOT NULL
            AND json_type(hit, '$.owner') IS DISTINCT FROM 'NULL'
            AND json_type(hit, '$.followers') IS DISTINCT FROM 'NULL'
            AND json_type(hit, '$.tracks') IS DISTINCT FROM 'NULL' AS is_valid
    FROM (
        SELECT run_ts, query, query_rank, unnest(list) AS hit, CAST(unnest(range(len(list))) AS INT) AS result_pos
        FROM search_lists
    )
),
hits AS (
    SELECT *, query AS category,
        if(json_type(hit, '$.name') IS NULL, 'Unknown', hit ->> '$.name') AS playlist_name,
        if(json_type(hit, '$.owner.display_name') IS NULL, 'Unknown', hit ->> '$.owner.display_name') AS owner,
        CAST(if(json_type(hit, '$.followers.total') IS NULL, '0', hit ->> '$.followers.total') AS INT)
            AS follower_count,
        CAST(if(json_type(hit, '$.tracks.total') IS NULL, '0', hit ->> '$.tracks.total') AS INT) AS total_tracks,
        row_number() OVER (PARTITION BY run_ts ORDER BY query_rank, result_pos) AS hit_no,
        row_number() OVER (
            PARTITION BY playlist_id, snapshot_date ORDER BY run_ts DESC, query_rank DESC, result_pos DESC
        ) = 1 AS last_of_day
    FROM all_hits
    WHERE is_valid
)
