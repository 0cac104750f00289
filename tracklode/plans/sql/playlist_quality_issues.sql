WITH {hits},
faults AS (
    SELECT run_ts, query_rank, -1 AS result_pos, 'page' AS record_type, CAST(NULL AS VARCHAR) AS record_id,
        'invalid_format' AS issue_type, 'high' AS severity, 'response has no list of hits' AS fault
    FROM search_lists WHERE list IS NULL
    UNION ALL
    SELECT run_ts, query_rank, result_pos, 'playlist', playlist_id, 'missing_field', 'high',
        CASE WHEN coalesce(json_type(hit), 'NULL') = 'NULL' THEN 'hit is null'
            WHEN playlist_id IS NULL THEN 'id is missing or empty'
            WHEN json_type(hit, '$.owner') = 'NULL' THEN 'owner is null'
            WHEN json_type(hit, '$.followers') = 'NULL' THEN 'followers is null'
            ELSE 'tracks is null' END
    FROM all_hits WHERE NOT is_valid
    UNION ALL
    SELECT run_ts, query_rank, result_pos, 'playlist', playlist_id, 'duplicate', 'low', 'playlist was found before'
    FROM hits QUALIFY row_number() OVER (PARTITION BY run_ts, playlist_id ORDER BY hit_no) > 1
)
SELECT * EXCLUDE (fault), printf('%s (phrase %d, result %d)', fault, query_rank, result_pos) AS issue_description
FROM faults
