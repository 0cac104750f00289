"""Storage layer: schemas, the landing zone, exports and the table store."""
