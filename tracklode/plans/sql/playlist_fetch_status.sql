WITH {items}, {fetches}
SELECT * FROM fetches
