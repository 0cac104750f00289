CASE WHEN regexp_full_match(raw_date, '[0-9]{4}(-[0-9]{2}){0,2}') AND raw_date NOT LIKE '0000%'
    THEN TRY_CAST(left(raw_date || '-01-01', 10) AS DATE) END
