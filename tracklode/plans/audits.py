"""Jobs that run data quality checks on raw pages and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklode.catalog.tracks import detect_attribute_drift
from tracklode.ingest.hits import HIT_ORDER
from tracklode.ingest.items import FETCH_KEY
from tracklode.operators.joins import union_all
from tracklode.quality import integrity, issues, plausibility
from tracklode.sources import schemas
from tracklode.sources.store import Dataset, Store
from tracklode.sources.workspace import materialize


def _union_with_labels(label_column: str, results: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        *(
            df.select(lit(label).alias(label_column), "*")
            for label, df in results.items()
        )
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every collected table for null or duplicate keys."""
    data = Dataset(spark, data_dir)
    violations = {
        name: integrity.key_violations(data.read(spec), spec.key)
        for name, spec in schemas.EXPORTED.items()
    }
    return _union_with_labels("table_name", violations)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key relationship."""
    data = Dataset(spark, data_dir)
    entries, tracks = data.entries, data.tracks
    relations = {
        "entry_playlist": (entries, data.playlists, schemas.PLAYLISTS.key),
        "entry_track": (entries, tracks, ["track_id"]),
        "source_track": (data.sources, tracks, ["track_id"]),
        "reading_track": (data.readings, tracks, ["track_id"]),
        "track_artist": (tracks, data.artist_details, ["artist_id"]),
        "track_album": (tracks, data.album_details, ["album_id"]),
    }
    return _union_with_labels(
        "relation",
        {
            name: integrity.orphan_counts(*relation)
            for name, relation in relations.items()
        },
    )


def playlist_quality_issues(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log and return every malformed search page and every rejected or duplicate hit."""
    search_issues = materialize(
        issues.find_search_issues(Dataset(spark, data_dir).search_pages)
    )
    issues.log_issues(Store(spark, store_dir).issues, search_issues)
    return search_issues.select(
        *HIT_ORDER,
        "record_type",
        "record_id",
        "issue_type",
        "severity",
        "issue_description"
    )


def track_quality_issues(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log and return every playlist item with missing fields, an invalid duration or date, or a duplicate track."""
    item_issues = materialize(
        issues.find_item_issues(Dataset(spark, data_dir).track_pages)
    )
    issues.log_issues(Store(spark, store_dir).issues, item_issues)
    return item_issues.select(
        *FETCH_KEY, "item_pos", "rule", "record_id", "issue_type", "severity"
    )


def log_stored_issues(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log missing values in stored tracks and playlists, and return the full issue log."""
    data = Dataset(spark, data_dir)
    issue_log = Store(spark, store_dir).issues
    issues.log_issues(
        issue_log, issues.find_missing_values(data.tracks, data.playlists)
    )
    field_name = issues.missing_field_name().alias("field_name")
    return issue_log.read().select(
        "issue_id", "record_type", "record_id", field_name, "issue_type", "detected_at"
    )


def track_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose stored title or popularity differs from their latest landed observation."""
    data = Dataset(spark, data_dir)
    return detect_attribute_drift(data.tracks, data.track_pages)


def popularity_spikes(
    spark: SparkSession, data_dir: str, min_jump: int = 15
) -> DataFrame:
    """Find popularity outliers that deviate from both adjacent readings and could be mistaken for a trend."""
    return plausibility.popularity_spikes(Dataset(spark, data_dir).readings, min_jump)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of API-reported tracks that are present in the store."""
    data = Dataset(spark, data_dir)
    return plausibility.compute_completeness(data.playlists, data.entries)
