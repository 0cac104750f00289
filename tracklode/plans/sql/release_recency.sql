SELECT 2025 AS as_of_year, count(recent) AS dated_tracks, count(*) - count(recent) AS undated_tracks,
    count(*) FILTER (recent) AS recent_tracks, 100 * avg(CAST(recent AS INT)) AS recent_pct
FROM (SELECT release_year IN (2023, 2024, 2025) AS recent FROM tracks)
