"""Table collections: the writable store used by jobs and the read-only dataset used by reports."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklode.session import run_concurrently
from tracklode.sources import schemas
from tracklode.sources.files import Folder, Location
from tracklode.sources.landing import Landing
from tracklode.sources.schemas import TableSpec, conform
from tracklode.sources.table import Table, empty_frame, stored_tables, unused_paths
from tracklode.sources.workspace import application_folder


class Dataset:
    """Read-only access to the tables in one or more directories.

    Each directory may be a store, a landing zone, or an export with one `<table>.parquet` per table.
    """

    def __init__(self, spark: SparkSession, folders: Folder | list[Folder]):
        self.spark = spark
        self.locations = [
            Location(spark, folder)
            for folder in (folders if isinstance(folders, list) else [folders])
        ]

    @property
    def playlists(self) -> DataFrame:
        return self.read(schemas.PLAYLISTS)

    @property
    def tracks(self) -> DataFrame:
        return self.read(schemas.TRACKS)

    @property
    def entries(self) -> DataFrame:
        return self.read(schemas.PLAYLIST_TRACKS)

    @property
    def sources(self) -> DataFrame:
        return self.read(schemas.TRACK_SOURCES)

    @property
    def readings(self) -> DataFrame:
        """Popularity readings, excluding history rows that only have a playlist count."""
        source = self._find(schemas.POPULARITY_HISTORY)
        if isinstance(source, Table):
            history = source.stored().filter(col(schemas.COUNTED_ONLY).isNull())
        else:
            history = self.read(schemas.POPULARITY_HISTORY)
        return history.select(*schemas.POPULARITY_HISTORY.key, "popularity")

    @property
    def artist_details(self) -> DataFrame:
        return self.read(schemas.ARTIST_DETAILS)

    @property
    def album_details(self) -> DataFrame:
        return self.read(schemas.ALBUM_DETAILS)

    @property
    def calls(self) -> DataFrame:
        return self.read(schemas.API_CALL_LOG)

    @property
    def search_pages(self) -> DataFrame:
        return self.read(schemas.SEARCH_PAGES)

    @property
    def track_pages(self) -> DataFrame:
        return self.read(schemas.TRACK_PAGES)

    def specs(self) -> list[TableSpec]:
        """Return the specs of all available tables, both declared ones and any others written by jobs."""
        declared_specs = (
            schemas.RAW_TABLES + schemas.BASE_TABLES + schemas.SUMMARY_TABLES
        )
        specs_by_name = {spec.name: spec for spec in declared_specs if self.has(spec)}
        for location in self.locations:
            for table in stored_tables(self.spark, location):
                specs_by_name.setdefault(table.spec.name, table.spec)
        return list(specs_by_name.values())

    def has(self, spec: TableSpec) -> bool:
        return self._find(spec) is not None

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema. Missing columns are null; a store's missing base tables are empty."""
        match self._find(spec):
            case Location() as export:
                return self.spark.read.schema(spec.columns).parquet(str(export))
            case Landing() as landing:
                return landing.read(spec)
            case Table() as table:
                return table.read()
        if spec in schemas.BASE_TABLES and any(
            isinstance(self._find(other), Table) for other in schemas.BASE_TABLES
        ):
            return empty_frame(self.spark, spec.types)
        raise FileNotFoundError(
            f"There is no table {spec.name} in {', '.join(map(str, self.locations))}"
        )

    def for_import(self, spec: TableSpec) -> tuple[DataFrame, dict]:
        """Return a table's rows and commit metadata in store format. Columns missing from an export get defaults."""
        match self._find(spec):
            case Location() as export:
                return (
                    conform(
                        self.spark.read.parquet(str(export)),
                        spec,
                        datetime.now(UTC).replace(tzinfo=None),
                    ),
                    {},
                )
            case Table() as table:
                return table.stored(), table.notes()
        return self.read(spec), {}

    def _find(self, spec: TableSpec) -> Location | Landing | Table | None:
        """Return the table's export file, landing zone or stored table from the first directory that has one."""
        names = {
            spec.name,
            *(
                name
                for name, export_spec in schemas.EXPORTED.items()
                if export_spec is spec
            ),
        }
        for location in self.locations:
            for file in (location / f"{name}.parquet" for name in sorted(names)):
                if file.exists():
                    return file
            if (
                spec in (schemas.SEARCH_PAGES, schemas.TRACK_PAGES)
                and (location / spec.name).exists()
            ):
                return Landing(self.spark, location)
            if (table := Table(self.spark, location, spec)).exists():
                return table
        return None


class Store:
    """Writable tables in a directory. Defaults to a directory on shared storage that lasts until the application ends."""

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        self.spark = spark
        self.location = (
            Location(spark, folder) if folder else application_folder(spark, "store")
        )
        self.playlists = self.table(schemas.PLAYLISTS)
        self.tracks = self.table(schemas.TRACKS)
        self.entries = self.table(schemas.PLAYLIST_TRACKS)
        self.sources = self.table(schemas.TRACK_SOURCES)
        self.readings = self.table(schemas.POPULARITY_HISTORY)
        self.issues = self.table(schemas.QUALITY_ISSUES)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.location, spec)

    def rebuild(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        return self.table(spec).save(df, refresh=True)

    def unused_paths(self) -> list[Location]:
        """List data directories and files that no table currently references. This library never deletes them."""
        table_dirs = (self.location / name for name in self.location.names())
        return [
            path
            for table_dir in table_dirs
            if (table_dir / "versions").exists()
            for path in unused_paths(table_dir)
        ]

    def copy_missing(self, dataset: Dataset, specs: Sequence[TableSpec]) -> "Store":
        """Copy the given tables from `dataset`, skipping those that already exist in the store."""

        def copy_if_missing(table: Table) -> None:
            if not table.exists():
                df, notes = dataset.for_import(table.spec)
                table.replace_with_copy(df, notes)

        run_concurrently(
            self.spark, *(partial(copy_if_missing, self.table(spec)) for spec in specs)
        )
        return self
