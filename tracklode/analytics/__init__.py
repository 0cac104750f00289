"""Reports on artists, categories, playlists, tracks and the request log."""
