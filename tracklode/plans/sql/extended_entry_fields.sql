WITH {items}
SELECT playlist_id, track_id, snapshot_date, item_pos AS position,
    CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = (item ->> '$.added_at') AND year(parsed) > 0 THEN parsed END
        AS added_at,
    item ->> '$.added_by.id' AS added_by_id
FROM (SELECT *, try_strptime(item ->> '$.added_at', '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM items)
QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id, snapshot_date ORDER BY run_ts, item_pos) = 1
