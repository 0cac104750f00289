WITH {hits}
SELECT playlist_id, snapshot_date, hit ->> '$.description' AS playlist_description, hit ->> '$.owner.id' AS owner_id,
    hit ->> '$.url' AS playlist_url, query AS search_query
FROM hits WHERE last_of_day
