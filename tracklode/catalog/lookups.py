"""Secondary indexes for selective lookups.

A table's files have a single sort order, so file statistics only support data skipping on those columns.
Each secondary index is a narrow copy of the table, sorted by a different lookup column.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from tracklode.session import run_concurrently
from tracklode.sources.schemas import ARTISTS, PLAYLIST_TRACKS, TRACKS, TableSpec
from tracklode.sources.store import Store

_SOURCE_VERSION_KEY = "copied_version"


@dataclass(frozen=True)
class SecondaryIndex:
    """A projection of a table's key, the indexed `column` and any extra columns in `further`, sorted by `column`."""

    name: str
    source: TableSpec
    column: str
    further: tuple[str, ...] = ()

    @property
    def spec(self) -> TableSpec:
        column_names = dict.fromkeys([self.column, *self.source.key, *self.further])
        schema_ddl = ", ".join(
            f"{name} {self.source.types[name]}" for name in column_names
        )
        return TableSpec(
            self.name, schema_ddl, key=self.source.key, sort_by=(self.column,)
        )

    def refresh(self, store: Store) -> None:
        """Rebuild the index if it is missing or stale. Do nothing if the source table does not exist."""
        source = store.table(self.source)
        if source.exists() and not self._is_current(store):
            metadata = {_SOURCE_VERSION_KEY: source.version()}
            store.table(self.spec).replace_clustered(
                source.read().select(*self.spec.types), metadata
            )

    def find(self, store: Store, condition: Column) -> DataFrame:
        """Return rows matching a condition on the indexed column, falling back to the source table if the index is stale."""
        table = store.table(self.spec if self._is_current(store) else self.source)
        return table.read().select(*self.spec.types).filter(condition)

    def _is_current(self, store: Store) -> bool:
        return (
            store.table(self.spec).notes().get(_SOURCE_VERSION_KEY)
            == store.table(self.source).version()
        )


ENTRIES_BY_TRACK = SecondaryIndex(
    "entries_by_track", PLAYLIST_TRACKS, "track_id", ("position",)
)
TRACKS_BY_POPULARITY = SecondaryIndex(
    "tracks_by_popularity", TRACKS, "popularity", ("track_name", "artist_name")
)
ARTISTS_BY_POPULARITY = SecondaryIndex(
    "artists_by_popularity", ARTISTS, "popularity", ("artist_name",)
)
ARTISTS_BY_FOLLOWERS = SecondaryIndex(
    "artists_by_followers", ARTISTS, "follower_count", ("artist_name",)
)

SECONDARY_INDEXES = (
    ENTRIES_BY_TRACK,
    TRACKS_BY_POPULARITY,
    ARTISTS_BY_POPULARITY,
    ARTISTS_BY_FOLLOWERS,
)


def refresh_indexes(store: Store) -> None:
    """Concurrently refresh all secondary indexes whose source tables exist in the store."""
    run_concurrently(
        store.spark, *(partial(index.refresh, store) for index in SECONDARY_INDEXES)
    )
