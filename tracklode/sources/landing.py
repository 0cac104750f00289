"""The landing zone, where the collector writes API responses as JSON Lines, one response per line.

    <landing>/search_pages/<delivery>/*.json
    <landing>/track_pages/<delivery>/*.json
    <landing>/manifests/<delivery>.json        {"delivery": "<delivery>"}

A delivery contains one or more complete runs. Its manifest is written last and signals that all of
their pages have landed. Page files may also be compressed, as `*.json.gz`.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklode.session import run_concurrently
from tracklode.sources.files import Folder, Location
from tracklode.sources.schemas import SEARCH_PAGES, TRACK_PAGES, TableSpec
from tracklode.sources.table import empty_frame

# Spark's default format would truncate run timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Limit the file size, because gzip files are not splittable.
_PAGES_PER_GZIP_FILE = 4096


class Landing:
    """Reader and writer for a landing zone."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.location = Location(spark, folder)
        self._manifests = self.location / "manifests"

    def search_pages(self, deliveries: Sequence[str] | None = None) -> DataFrame:
        """Read search responses from the given deliveries, or from all deliveries by default."""
        return self.read(SEARCH_PAGES, deliveries)

    def track_pages(self, deliveries: Sequence[str] | None = None) -> DataFrame:
        """Read track responses from the given deliveries, or from all deliveries by default."""
        return self.read(TRACK_PAGES, deliveries)

    def deliveries(self) -> list[str]:
        """Return the names of all deliveries, including incomplete ones."""
        return sorted(
            {
                name
                for spec in (SEARCH_PAGES, TRACK_PAGES)
                for name in (self.location / spec.name).names()
            }
        )

    def sealed(self) -> list[str]:
        """Return the names of the deliveries marked complete by a manifest."""
        return [name.removesuffix(".json") for name in self._manifests.names()]

    def manifest_stream(self, deliveries_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of completed delivery names, in order of arrival."""
        self._manifests.make_folder()
        reader = self.spark.readStream.schema("delivery string").option(
            "mode", "FAILFAST"
        )
        return reader.option("maxFilesPerTrigger", deliveries_per_batch).json(
            str(self._manifests)
        )

    def write(
        self,
        delivery: str,
        search_pages: DataFrame,
        track_pages: DataFrame,
        compressed: bool = False,
    ) -> None:
        """Append pages to a delivery. Loads ignore them until `seal` writes its manifest."""

        def write_pages(spec: TableSpec, pages: DataFrame) -> None:
            writer = (
                pages.select(*spec.types)
                .write.mode("append")
                .option("timestampNTZFormat", _TIME_FORMAT)
            )
            if compressed:
                writer = writer.options(
                    compression="gzip", maxRecordsPerFile=_PAGES_PER_GZIP_FILE
                )
            writer.json(str(self.location / spec.name / delivery))

        run_concurrently(
            self.spark,
            partial(write_pages, SEARCH_PAGES, search_pages),
            partial(write_pages, TRACK_PAGES, track_pages),
        )

    def seal(self, delivery: str) -> None:
        """Mark the delivery as complete by writing its manifest."""
        (self._manifests / f"{delivery}.json").publish_text(
            json.dumps({"delivery": delivery}) + "\n"
        )

    def read(
        self, spec: TableSpec, deliveries: Sequence[str] | None = None
    ) -> DataFrame:
        """Read search or track pages with their declared schema."""
        root = self.location / spec.name
        directories = (
            [root]
            if deliveries is None
            else [root / delivery for delivery in deliveries]
        )
        paths = [str(directory) for directory in directories if directory.exists()]
        if not paths:
            return empty_frame(self.spark, spec.types)
        # Malformed response bodies are handled downstream. A malformed line means a corrupt file, so fail fast.
        return self.spark.read.schema(spec.columns).json(
            paths, mode="FAILFAST", recursiveFileLookup=True
        )
