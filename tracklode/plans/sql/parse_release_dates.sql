SELECT *, CASE WHEN release_date IS NOT NULL THEN ['year', 'month', 'day'][length(raw_date) // 3] END AS date_precision
FROM (
    SELECT *, TRY_CAST(regexp_extract(raw_date, '^[0-9]{4}') AS INT) AS release_year, {parsed_date} AS release_date
    FROM (SELECT DISTINCT album_id, release_date AS raw_date FROM album_details)
)
