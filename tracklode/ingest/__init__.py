"""Ingest landed search and track pages into the playlist, track and entry tables."""
