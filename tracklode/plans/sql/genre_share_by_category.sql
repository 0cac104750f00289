WITH {facts},
latest AS (
    SELECT artist_id,
        list_distinct([lower(trim(piece, ' ')) FOR piece IN string_split(genres, ',') IF trim(piece, ' ') <> ''])
            AS list
    FROM artist_details
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, genres DESC) = 1
),
tagged AS (
    SELECT category, list, count(*) OVER (PARTITION BY category) AS total
    FROM facts JOIN latest USING (artist_id) WHERE len(list) > 0
)
SELECT category, genre, count(*) AS entries, 100 * count(*) / min(total) AS share_pct
FROM (SELECT category, unnest(list) AS genre, total FROM tagged)
GROUP BY category, genre
