"""Detect data quality issues and record them in the issue log.

Each check returns the log's columns except `issue_id`, plus columns that locate the record.
The description includes that location so that every logged issue is distinguishable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    map_from_arrays,
    regexp_extract,
    struct,
    when,
)

from tracklode.functions.dates import release_date
from tracklode.functions.text import null_if_empty
from tracklode.ingest.hits import (
    HIT_ORDER,
    PLAYLIST_FIELDS,
    explode_hits,
    parse_search_pages,
)
from tracklode.ingest.items import (
    FETCH_KEY,
    TRACK_FIELDS,
    assemble_fetches,
    explode_items,
)
from tracklode.ingest.rules import DEFAULT_RULES, LoadRules
from tracklode.operators.joins import lookup_join, union_all
from tracklode.operators.ranking import number_rows
from tracklode.sources.table import Table
from tracklode.sources.workspace import materialize, scratch_scope

# Validation rules for playlist items: rule name -> (issue type, severity, message).
ITEM_RULES = {
    "structure": (
        "missing_field",
        "high",
        "track, id, name, album or first artist is missing",
    ),
    "duration": ("invalid_format", "medium", "duration is missing or out of range"),
    "release_date": ("invalid_format", "medium", "release date is not a real date"),
    "repeat": ("duplicate", "low", "track occurs earlier in the playlist"),
}

_ISSUE_KEY = ("detected_at", "record_type", "record_id", "issue_description")


def _issue_columns(record_type: str, issue_type: str, severity: str) -> list[Column]:
    labels = {
        "record_type": record_type,
        "issue_type": issue_type,
        "severity": severity,
    }
    return [lit(label).alias(name) for name, label in labels.items()]


def _find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], order: Column
) -> DataFrame:
    """Return all but the first row per key. Joins back only duplicate keys and avoids sorting a key in one task."""
    dup_keys = (
        df.groupBy(*key_cols)
        .agg(F.min(order).alias("first"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    return (
        lookup_join(df, dup_keys, key_cols)
        .filter(order > col("first"))
        .select(df.columns)
    )


def find_search_issues(search_pages: DataFrame) -> DataFrame:
    """Find malformed search pages (at `result_pos` -1), invalid hits and duplicate playlist hits within a run."""
    parsed = parse_search_pages(search_pages)
    hits = materialize(
        explode_hits(parsed).select(
            *HIT_ORDER, col("playlist_id").alias("record_id"), "fault"
        )
    )
    malformed_pages = parsed.filter(col("hits").isNull()).select(
        "run_ts",
        "query_rank",
        lit(-1).alias("result_pos"),
        lit("response has no list of hits").alias("fault"),
    )
    duplicates = _find_duplicate_rows(
        hits.filter(col("fault").isNull()), ["run_ts", "record_id"], struct(*HIT_ORDER)
    )
    issues = union_all(
        malformed_pages.select("*", *_issue_columns("page", "invalid_format", "high")),
        hits.filter(col("fault").isNotNull()).select(
            "*", *_issue_columns("playlist", "missing_field", "high")
        ),
        duplicates.fillna({"fault": "playlist was found before"}).select(
            "*", *_issue_columns("playlist", "duplicate", "low")
        ),
    )
    description = format_string(
        "%s (phrase %d, result %d)", "fault", "query_rank", "result_pos"
    )
    return issues.withColumns(
        {"issue_description": description, "detected_at": col("run_ts")}
    ).drop("fault")


def find_item_issues(
    track_pages: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per playlist item and violated rule in `ITEM_RULES`. Malformed items fail only `structure`."""
    fetches = assemble_fetches(
        track_pages, ["well_formed", "valid", "track_id", "release_text"], rules
    )
    release_text = col("release_text")
    well_formed = col("well_formed")
    failed_rules = array(
        when(~well_formed, "structure"),
        when(well_formed & ~col("valid"), "duration"),
        when(
            well_formed
            & null_if_empty(release_text).isNotNull()
            & release_date(release_text).isNull(),
            "release_date",
        ),
    )
    id_cols = [*FETCH_KEY, "item_pos", "record_id"]
    items = materialize(
        explode_items(fetches)
        .withColumnRenamed("track_id", "record_id")
        .select(*id_cols, well_formed, array_compact(failed_rules).alias("broken"))
    )
    duplicates = _find_duplicate_rows(
        items.filter(well_formed).select(id_cols),
        [*FETCH_KEY, "record_id"],
        col("item_pos"),
    )
    violations = union_all(
        items.select(*id_cols, explode("broken").alias("rule")),
        duplicates.withColumn("rule", lit("repeat")),
    )
    rule_lookup = map_from_arrays(
        lit(list(ITEM_RULES)), lit([list(metadata) for metadata in ITEM_RULES.values()])
    )
    issue_type, severity, message = (rule_lookup[col("rule")][i] for i in range(3))
    return violations.withColumns(
        {
            "record_type": lit("track"),
            "issue_type": issue_type,
            "severity": severity,
            "issue_description": format_string(
                "%s (playlist %s, position %d)", message, "playlist_id", "item_pos"
            ),
            "detected_at": col("run_ts"),
        }
    )


def find_missing_values(tracks: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return one row per null field of a stored track or playlist snapshot. Checks only fields that every load sets."""

    def find_nulls(
        df: DataFrame,
        record_type: str,
        timestamp_col: str,
        fields: Sequence[str],
        location: Column,
    ) -> DataFrame:
        null_fields = array_compact(
            array(*(when(col(name).isNull(), name) for name in fields))
        )
        return df.withColumn("field_name", explode(null_fields)).select(
            col(f"{record_type}_id").alias("record_id"),
            *_issue_columns(record_type, "missing_field", "medium"),
            format_string("%s is null in the %s", "field_name", location).alias(
                "issue_description"
            ),
            col(timestamp_col).alias("detected_at"),
        )

    snapshot_label = concat(lit("snapshot of "), col("snapshot_date").cast("string"))
    return union_all(
        find_nulls(tracks, "track", "first_seen_at", TRACK_FIELDS, lit("track master")),
        find_nulls(
            playlists, "playlist", "ingested_at", PLAYLIST_FIELDS, snapshot_label
        ),
    )


def missing_field_name() -> Column:
    """Extract the field name from a logged `find_missing_values` issue. Returns null for other issues."""
    return null_if_empty(
        regexp_extract("issue_description", r"^(\w+) is null in the ", 1)
    )


def log_issues(issue_log: Table, issues: DataFrame) -> None:
    """Append issues that are not logged yet, assigning sequential ids after the current maximum."""
    issues = issues.select(
        [name for name in issue_log.spec.types if name != "issue_id"]
    )
    max_id = 0
    if issue_log.exists():
        max_id = issue_log.read().agg(F.max("issue_id")).first()[0] or 0
        issues = lookup_join(
            issues,
            issue_log.read().select(*_ISSUE_KEY),
            _ISSUE_KEY,
            "left_anti",
            null_safe=True,
        )
    with scratch_scope(issue_log.spark):
        issue_log.append(
            number_rows(issues, _ISSUE_KEY, "issue_id", start=max_id + 1).select(
                *issue_log.spec.types
            )
        )
