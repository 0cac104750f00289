track_lists AS (
    SELECT run_ts, playlist_id, page_offset,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END
        END AS list
    FROM (SELECT DISTINCT * FROM track_pages)
),
reached_pages AS (
    SELECT * FROM track_lists
    WHERE page_offset >= 0 AND page_offset % 100 = 0
    QUALIFY page_offset = 100 * count(CASE WHEN len(list) >= 100 THEN 1 END) OVER (
        PARTITION BY run_ts, playlist_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
all_items AS (
    SELECT *, CAST(run_ts AS DATE) AS snapshot_date, nullif(track ->> '$.id', '') AS track_id,
        TRY_CAST(track ->> '$.duration_ms' AS INT) AS duration_ms,
        track ->> '$.album.release_date' AS raw_date,
        nullif(track ->> '$.id', '') IS NOT NULL
            AND json_type(track, '$.name') IS NOT NULL
            AND json_type(track, '$.album') IS DISTINCT FROM 'NULL'
            AND json_type(track, '$.artists[0]') IS DISTINCT FROM 'NULL' AS well_formed
    FROM (
        SELECT *, json_extract(item, '$.track') AS track
        FROM (
            SELECT run_ts, playlist_id, unnest(list) AS item,
                CAST(page_offset + unnest(range(len(list))) AS INT) AS item_pos
            FROM reached_pages
        )
    )
),
items AS (
    SELECT *, track ->> '$.name' AS track_name,
        if(json_type(track, '$.artists[0].name') IS NULL, 'Unknown', track ->> '$.artists[0].name') AS artist_name,
        if(json_type(track, '$.album.name') IS NULL, 'Unknown', track ->> '$.album.name') AS album_name,
        TRY_CAST(regexp_extract(raw_date, '^[0-9]{4}') AS INT) AS release_year,
        CAST(if(json_type(track, '$.popularity') IS NULL, '0', track ->> '$.popularity') AS INT) AS popularity,
        CAST(if(json_type(track, '$.explicit') IS NULL, 'false', track ->> '$.explicit') AS BOOLEAN) AS explicit
    FROM all_items
    WHERE well_formed AND duration_ms BETWEEN 30000 AND 600000
)
