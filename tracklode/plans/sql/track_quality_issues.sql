WITH {items},
findings AS (
    SELECT *, 'structure' AS rule, 'missing_field' AS issue_type, 'high' AS severity FROM all_items
        WHERE NOT well_formed
    UNION ALL
    SELECT *, 'duration', 'invalid_format', 'medium' FROM all_items
    WHERE well_formed AND coalesce(duration_ms, 0) NOT BETWEEN 30000 AND 600000
    UNION ALL
    SELECT *, 'release_date', 'invalid_format', 'medium' FROM all_items
    WHERE well_formed AND raw_date <> '' AND {parsed_date} IS NULL
    UNION ALL
    SELECT *, 'repeat', 'duplicate', 'low' FROM all_items WHERE well_formed
    QUALIFY row_number() OVER (PARTITION BY run_ts, playlist_id, track_id ORDER BY item_pos) > 1
)
SELECT run_ts, playlist_id, item_pos, rule, track_id AS record_id, issue_type, severity FROM findings
