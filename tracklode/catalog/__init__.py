"""Tables derived from the ingested data: artists, albums, lineage and histories."""
