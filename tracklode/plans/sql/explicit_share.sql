WITH {facts}
SELECT category, count(explicit) AS rated_entries, count(*) FILTER (explicit) AS explicit_entries,
    100 * avg(CAST(explicit AS INT)) AS explicit_pct
FROM facts GROUP BY category
