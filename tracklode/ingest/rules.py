"""Load configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadRules:
    """Filters and limits for a load. The defaults accept all valid landed data.

    Attributes:
        page_size: Number of items on a full track page.
        min_duration_ms, max_duration_ms: Inclusive bounds on track duration.
        hits_per_phrase: If set, keep only the first N hits of each search.
        playlists_per_run: If set, load tracks for at most this many playlists per run.
        extended: Also store descriptions, ids, flags, codes and positions, which a fast load skips.
        data_source: Source label written to playlist rows.
    """

    page_size: int = 100
    min_duration_ms: int = 30_000
    max_duration_ms: int = 600_000
    hits_per_phrase: int | None = None
    playlists_per_run: int | None = None
    extended: bool = False
    data_source: str = "fast_collection"


DEFAULT_RULES = LoadRules()

# Limits that fit a rate-limited collector's request budget for one run.
REQUEST_BUDGET_RULES = LoadRules(hits_per_phrase=50, playlists_per_run=200)
