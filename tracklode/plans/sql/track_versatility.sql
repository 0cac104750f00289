WITH {facts},
served AS (
    SELECT CAST(count(DISTINCT category) AS INT) AS category_count FROM facts
        WHERE category IS NOT NULL GROUP BY track_id
)
SELECT category_count, count(*) AS tracks,
    100 * (SELECT avg(CAST(s.category_count >= served.category_count AS INT)) FROM served s) AS pct_at_least,
    category_count >= 3 AS versatile
FROM served GROUP BY category_count
