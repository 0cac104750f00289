WITH {hits}, {items}, {sightings}
SELECT track_id, snapshot_date, popularity FROM popularity_readings
UNION ALL
SELECT track_id, snapshot_date, popularity
FROM sightings ANTI JOIN popularity_readings USING (track_id, snapshot_date)
QUALIFY row_number() OVER (PARTITION BY track_id, snapshot_date ORDER BY run_ts, first_hit, item_pos) = 1
