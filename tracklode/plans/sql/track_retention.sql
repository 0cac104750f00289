WITH {observed_days}, {spells},
stays AS (
    SELECT CAST(coalesce(removed_date, last_date) - first_date AS INT) AS days, removed_date FROM spells
    WHERE first_date > (SELECT min(snapshot_date) FROM playlist_tracks e WHERE e.playlist_id = spells.playlist_id)
),
steps AS (
    SELECT days, (SELECT count(*) FROM stays s WHERE s.days >= stays.days) AS at_risk, count(removed_date) AS removed
    FROM stays GROUP BY days
)
SELECT *, 100 * product(1 - removed / at_risk) OVER (ORDER BY days) AS retained_pct FROM steps
