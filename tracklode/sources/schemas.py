"""Table definitions: schemas, primary keys, defaults and storage layout."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tracklode.functions.dates import time_literal

# The run that loaded a row, or null for imported rows. Determines which rows a late-arriving run may correct.
LOADED_BY = "loaded_by_run"

# True for a popularity history row that has a playlist count but no reading yet, and null otherwise.
COUNTED_ONLY = "counted_only"


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(",") if column.strip())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        columns: The declared columns in order, as a DDL string: `name type, ...`.
        key: Primary key columns.
        split_by: Partition column. Filters on it benefit from partition pruning.
        sort_by: Sort order within files, so that lookups on these columns can skip data using Parquet statistics.
        stamped: Columns that default to the run timestamp or date.
        defaults: Default values for other columns missing from a batch; the rest default to null.
        bookkeeping: Internal metadata columns that are stored with the rows but hidden from readers.
        merged_by: SQL aggregate for each non-key column, for tables that may store several partial rows per key.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    split_by: str | None = None
    sort_by: tuple[str, ...] = ()
    stamped: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    bookkeeping: str = ""
    merged_by: dict[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """Data type of each declared column."""
        return _parse_column_types(self.columns)

    @property
    def stored_types(self) -> dict[str, str]:
        """Data type of each stored column, including internal metadata columns."""
        return self.types | _parse_column_types(self.bookkeeping)


def conform(df: DataFrame, spec: TableSpec, run_ts: datetime | Column) -> DataFrame:
    """Select and cast columns to match a table's schema, filling missing columns with their defaults.

    Timestamps default to `run_ts` rather than the current time, so that reruns are deterministic.
    """
    run_ts_col = time_literal(run_ts) if isinstance(run_ts, datetime) else run_ts
    input_cols = set(df.columns)

    def get_column_or_default(name: str) -> Column:
        if name in input_cols:
            return col(name)
        return run_ts_col if name in spec.stamped else lit(spec.defaults.get(name))

    candidate_cols = input_cols | set(spec.types)
    return df.select(
        [
            get_column_or_default(name).cast(dtype).alias(name)
            for name, dtype in spec.stored_types.items()
            if name in candidate_cols
        ]
    )


SEARCH_PAGES = TableSpec(
    "search_pages",
    "run_ts timestamp_ntz, query string, query_rank int, body string",
    key=("run_ts", "query_rank"),
)

TRACK_PAGES = TableSpec(
    "track_pages",
    "run_ts timestamp_ntz, playlist_id string, page_offset int, body string",
    key=("run_ts", "playlist_id", "page_offset"),
)

ARTIST_DETAILS = TableSpec(
    "artist_details",
    """artist_id string, artist_name string, genres string, popularity int, follower_count int,
    image_url string, artist_url string, fetched_at timestamp_ntz""",
    key=("artist_id",),
)

ALBUM_DETAILS = TableSpec(
    "album_details",
    """album_id string, album_name string, release_date string, total_tracks int, label string,
    popularity int, album_url string, fetched_at timestamp_ntz""",
    key=("album_id",),
)

PLAYLISTS = TableSpec(
    "playlists",
    """playlist_id string, snapshot_date date, playlist_name string, playlist_description string,
    owner string, owner_id string, follower_count int, total_tracks int, playlist_url string,
    category string, search_query string, data_source string, ingested_at timestamp_ntz""",
    key=("playlist_id", "snapshot_date"),
    split_by="snapshot_date",
    sort_by=("category", "follower_count"),
    stamped=("snapshot_date", "ingested_at"),
    bookkeeping=f"{LOADED_BY} timestamp_ntz",
)

TRACKS = TableSpec(
    "tracks",
    """track_id string, track_name string, track_name_clean string, artist_id string, artist_name string,
    artist_name_clean string, artist_genres string, album_id string, album_name string, album_type string,
    release_date date, release_year int, duration_ms int, popularity int, explicit boolean,
    track_number int, disc_number int, is_local boolean, is_playable boolean, preview_url string,
    isrc string, first_seen_at timestamp_ntz, last_updated_at timestamp_ntz""",
    key=("track_id",),
    sort_by=("artist_name", "popularity"),
    stamped=("first_seen_at", "last_updated_at"),
    bookkeeping=f"{LOADED_BY} timestamp_ntz",
)

PLAYLIST_TRACKS = TableSpec(
    "playlist_tracks",
    """playlist_id string, track_id string, snapshot_date date, playlist_name string, position int,
    added_at timestamp_ntz, added_by_id string, is_removed boolean, ingested_at timestamp_ntz""",
    key=("playlist_id", "track_id", "snapshot_date"),
    split_by="snapshot_date",
    sort_by=("playlist_id", "track_id"),
    stamped=("snapshot_date", "ingested_at"),
    defaults={"is_removed": False},
    bookkeeping=f"{LOADED_BY} timestamp_ntz",
)

ARTISTS = TableSpec(
    "artists",
    """artist_id string, artist_name string, artist_name_clean string, genres string, popularity int,
    follower_count int, image_url string, artist_url string, total_tracks_scraped int,
    first_seen_at timestamp_ntz, last_updated_at timestamp_ntz""",
    key=("artist_id",),
    sort_by=("artist_name_clean",),
    stamped=("first_seen_at", "last_updated_at"),
    defaults={"total_tracks_scraped": 0},
)

ALBUMS = TableSpec(
    "albums",
    """album_id string, album_name string, album_type string, release_date date, release_year int,
    total_tracks int, label string, artist_id string, artist_name string, popularity int,
    album_url string, first_seen_at timestamp_ntz""",
    key=("album_id",),
    stamped=("first_seen_at",),
)

TRACK_SOURCES = TableSpec(
    "track_sources",
    "track_id string, source_type string, source_id string, source_name string, discovered_at timestamp_ntz",
    key=("track_id", "source_type", "source_id"),
    split_by="source_type",
    sort_by=("track_id",),
    stamped=("discovered_at",),
)

QUALITY_ISSUES = TableSpec(
    "data_quality_issues",
    """issue_id bigint, record_type string, record_id string, issue_type string, issue_description string,
    severity string, detected_at timestamp_ntz""",
    key=("issue_id",),
    stamped=("detected_at",),
)

API_CALL_LOG = TableSpec(
    "api_call_log",
    """call_id bigint, endpoint string, method string, status_code int, response_time_ms int,
    error_message string, called_at timestamp_ntz""",
    key=("call_id",),
    stamped=("called_at",),
)

POPULARITY_HISTORY = TableSpec(
    "track_popularity_history",
    "track_id string, snapshot_date date, popularity int, playlist_count int",
    key=("track_id", "snapshot_date"),
    split_by="snapshot_date",
    sort_by=("track_id",),
    stamped=("snapshot_date",),
    bookkeeping=f"{COUNTED_ONLY} boolean",
)

TRACK_STATS = TableSpec(
    "track_stats",
    """track_id string, track_name string, artist_name string, popularity int, playlist_appearances bigint,
    source_diversity bigint, first_discovered timestamp_ntz, last_seen_in_playlist date""",
    key=("track_id",),
)

CATEGORY_STATS = TableSpec(
    "category_stats",
    "category string, playlist_count bigint, unique_tracks bigint, avg_duration double, avg_popularity double",
)

RAW_TABLES = (SEARCH_PAGES, TRACK_PAGES, ARTIST_DETAILS, ALBUM_DETAILS)
BASE_TABLES = (
    PLAYLISTS,
    TRACKS,
    PLAYLIST_TRACKS,
    ARTISTS,
    ALBUMS,
    TRACK_SOURCES,
    QUALITY_ISSUES,
    API_CALL_LOG,
    POPULARITY_HISTORY,
)
SUMMARY_TABLES = (TRACK_STATS, CATEGORY_STATS)

# Tables in a collector export, keyed by file name.
EXPORTED = {
    "search_pages": SEARCH_PAGES,
    "track_pages": TRACK_PAGES,
    "playlists": PLAYLISTS,
    "tracks": TRACKS,
    "playlist_tracks": PLAYLIST_TRACKS,
    "track_sources": TRACK_SOURCES,
    "popularity_readings": POPULARITY_HISTORY,
    "artist_details": ARTIST_DETAILS,
    "album_details": ALBUM_DETAILS,
    "api_call_log": API_CALL_LOG,
}
