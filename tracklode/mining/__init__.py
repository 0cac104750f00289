"""Data mining: near-duplicate playlists, track versions, co-occurrence and graph analysis."""
