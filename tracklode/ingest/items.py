"""Parse track pages into items. A fetch is all pages of one playlist in one run.

Pagination starts at offset 0 and advances by the page size. A fetch completes at the first partial or
empty page, and fails at the first unparseable or missing page. Any later pages are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    get,
    ifnull,
    inline,
    is_variant_null,
    lit,
    min_by,
    posexplode_outer,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from tracklode.functions.binding import evaluate_once
from tracklode.functions.dates import release_date, release_year, utc_time
from tracklode.functions.text import UNKNOWN, null_if_empty
from tracklode.functions.variants import get_variant_field, parse_json_array
from tracklode.ingest.hits import build_fetch_list
from tracklode.ingest.rules import DEFAULT_RULES, LoadRules
from tracklode.operators.joins import lookup_join, combine_summaries
from tracklode.operators.ranking import last_per_key
from tracklode.sources.schemas import TRACK_PAGES

FETCH_KEY = ("run_ts", "playlist_id")
OBSERVATION_ORDER = ("run_ts", "first_hit", "item_pos")

TRACK_FIELDS = (
    "track_name",
    "artist_name",
    "album_name",
    "release_year",
    "duration_ms",
    "popularity",
    "explicit",
)
EXTENDED_TRACK_FIELDS = (
    "artist_id",
    "album_id",
    "album_type",
    "track_number",
    "disc_number",
    "is_local",
    "is_playable",
    "preview_url",
    "isrc",
)
EXTENDED_ENTRY_FIELDS = ("added_at", "added_by_id")

# JSON fields needed to validate every item, followed by those parsed only on request.
# Unlike typed fields, variants distinguish a missing key from a JSON null.
_VALIDATED_FIELDS_DDL = (
    "id string, name variant, duration_ms int, artists array<variant>, album variant"
)
_TRACK_FIELD_DDL = {
    "popularity": "popularity variant",
    "explicit": "explicit variant",
    "track_number": "track_number int",
    "disc_number": "disc_number int",
    "is_local": "is_local boolean",
    "is_playable": "is_playable boolean",
    "preview_url": "preview_url string",
    "isrc": "external_ids struct<isrc string>",
}
_ITEM_FIELD_DDL = {
    "added_at": "added_at string",
    "added_by_id": "added_by struct<id string>",
}


def _extract_item_field(item: Column, name: str, rules: LoadRules) -> Column:
    """Extract or derive the named field from a parsed item."""
    track = item["track"]
    artist = get(track["artists"], 0)
    album = track["album"]
    match name:
        case "well_formed":
            has_id_and_name = (
                null_if_empty(track["id"]).isNotNull() & track["name"].isNotNull()
            )
            return has_id_and_name & ~is_variant_null(album) & ~is_variant_null(artist)
        case "valid":
            in_range = track["duration_ms"].between(
                rules.min_duration_ms, rules.max_duration_ms
            )
            return _extract_item_field(
                item, "well_formed", rules
            ) & in_range.eqNullSafe(True)
        case "track_id":
            return null_if_empty(track["id"])
        case "track_name":
            return get_variant_field(track["name"], "$", "string")
        case "artist_id":
            return get_variant_field(artist, "$.id", "string")
        case "artist_name":
            return get_variant_field(artist, "$.name", "string", absent=UNKNOWN)
        case "album_id":
            return get_variant_field(album, "$.id", "string")
        case "album_name":
            return get_variant_field(album, "$.name", "string", absent=UNKNOWN)
        case "album_type":
            return get_variant_field(album, "$.album_type", "string")
        case "release_text":
            return get_variant_field(album, "$.release_date", "string")
        case "release_year":
            return evaluate_once(
                _extract_item_field(item, "release_text", rules), release_year
            )
        case "release_date":
            return evaluate_once(
                _extract_item_field(item, "release_text", rules), release_date
            )
        case "popularity":
            return get_variant_field(track["popularity"], "$", "int", absent=0)
        case "explicit":
            return get_variant_field(track["explicit"], "$", "boolean", absent=False)
        case "isrc":
            return track["external_ids"]["isrc"]
        case "added_at":
            return utc_time(item["added_at"])
        case "added_by_id":
            return item["added_by"]["id"]
        case _:
            return track[name]


def parse_page_items(body: Column | str, fields: Sequence[str] = ()) -> Column:
    """Parse a response body into an array of items with the keys `fields` requires, or null if it cannot be parsed."""
    track_ddl = ", ".join(
        [
            _VALIDATED_FIELDS_DDL,
            *(_TRACK_FIELD_DDL[name] for name in fields if name in _TRACK_FIELD_DDL),
        ]
    )
    item_ddl = ", ".join(
        [
            f"track struct<{track_ddl}>",
            *(_ITEM_FIELD_DDL[name] for name in fields if name in _ITEM_FIELD_DDL),
        ]
    )
    return parse_json_array(body, ["items"], item_ddl)


def _parse_track_pages(
    pages: DataFrame, fields: Sequence[str], rules: LoadRules
) -> DataFrame:
    """Parse and deduplicate pages, projecting `items` to `fields` first so raw bodies are never shuffled."""

    def project_fields(item: Column) -> Column:
        return struct(
            *(_extract_item_field(item, name, rules).alias(name) for name in fields)
        )

    parsed = pages.select(
        *TRACK_PAGES.key,
        transform(parse_page_items("body", fields), project_fields).alias("items"),
    )
    # Explicit not-null filters give every downstream consumer the same shuffle plan, so Spark reuses the exchange.
    has_keys = (
        col("run_ts").isNotNull()
        & col("playlist_id").isNotNull()
        & col("page_offset").isNotNull()
    )
    return parsed.filter(has_keys).dropDuplicates(list(TRACK_PAGES.key))


def _find_stop_offsets(parsed: DataFrame, page_size: int) -> DataFrame:
    """Return each fetch's status and stop offset, the lowest expected offset without a full page.

    The expected offsets are 0 and the offset after every page aligned to `page_size`. Grouping by
    offset finds the stop offset without sorting a long playlist's pages in a single task.
    """
    offset = col("page_offset").cast("long")
    item_count = array_size("items")
    is_aligned = (offset >= 0) & (offset % page_size == 0)
    page_status = (
        when(item_count.isNull(), "failed")
        .when(item_count < page_size, "complete")
        .otherwise("full")
    )

    def build_candidate(stop_offset: Column, status: Column) -> Column:
        return struct(
            stop_offset.cast("long").alias("stop_offset"),
            status.cast("string").alias("status"),
        )

    candidates = array(
        build_candidate(lit(0), lit(None)),
        build_candidate(when(is_aligned, offset), page_status),
        build_candidate(when(is_aligned, offset + page_size), lit(None)),
    )
    return (
        parsed.select(*FETCH_KEY, inline(candidates))
        .filter(col("stop_offset").isNotNull())
        .groupBy(*FETCH_KEY, "stop_offset")
        .agg(ifnull(F.max("status"), lit("missing_page")).alias("status"))
        .filter(col("status") != "full")
        .groupBy(*FETCH_KEY)
        .agg(
            min_by("status", "stop_offset").alias("status"),
            F.min("stop_offset").alias("stop_offset"),
        )
    )


def assemble_fetches(
    pages: DataFrame,
    fields: Sequence[str],
    rules: LoadRules = DEFAULT_RULES,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated pages with their fetch's `status` and `stop_offset`. `items` is null for ignored pages.

    `wanted` filters the fetches and adds its columns, without an extra shuffle of the items.
    """
    parsed = _parse_track_pages(pages, fields, rules)
    fetches = _find_stop_offsets(parsed, rules.page_size)
    if wanted is not None:
        fetches = fetches.join(wanted, list(FETCH_KEY))
    offset = col("page_offset")
    is_valid_offset = offset.between(0, col("stop_offset")) & (
        offset % rules.page_size == 0
    )
    # Joining on the page key reuses the partitioning from deduplication, so the pages are not reshuffled.
    statuses = lookup_join(
        parsed.select(*TRACK_PAGES.key, col("items").isNotNull().alias("readable")),
        fetches,
        FETCH_KEY,
    )
    joined = parsed.join(statuses.hint("merge"), list(TRACK_PAGES.key))
    return joined.withColumn(
        "items", when(is_valid_offset & col("readable"), col("items"))
    ).drop("readable")


def explode_items(fetches: DataFrame) -> DataFrame:
    """Flatten usable pages to one row per item, with its playlist position as `item_pos`."""
    fetch_cols = fetches.drop("page_offset", "items", "status", "stop_offset").columns
    exploded = fetches.select(
        *fetch_cols, "page_offset", posexplode_outer("items").alias("index", "item")
    )
    return exploded.filter(col("index").isNotNull()).select(
        *fetch_cols,
        (col("page_offset") + col("index")).alias("item_pos"),
        to_date("run_ts").alias("snapshot_date"),
        "item.*",
    )


def get_valid_items(
    pages: DataFrame,
    fields: Sequence[str] = (),
    rules: LoadRules = DEFAULT_RULES,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return `track_id` and the given fields for every valid item. Invalid items are dropped individually."""
    items = explode_items(
        assemble_fetches(pages, ["valid", "track_id", *fields], rules, wanted)
    )
    return items.filter("valid").drop("valid")


def get_track_observations(
    hits: DataFrame,
    pages: DataFrame,
    fields: Sequence[str] = (),
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return valid items from playlists found by the same run's search, with the `OBSERVATION_ORDER` columns."""
    return get_valid_items(
        pages,
        fields,
        rules,
        wanted=build_fetch_list(hits, rules).select(*FETCH_KEY, "first_hit"),
    )


def compute_fetch_status(
    pages: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return each fetch's status ('complete', 'failed' or 'missing_page') with its page and item counts."""
    return (
        assemble_fetches(pages, ["valid"], rules)
        .groupBy(
            *FETCH_KEY, "status", col("stop_offset").cast("int").alias("stop_offset")
        )
        .agg(
            count("items").alias("pages_used"),
            ifnull(F.sum(array_size("items")), lit(0)).alias("raw_items"),
            count_if(col("items").isNull()).alias("pages_ignored"),
        )
    )


def summarise_runs(pages: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Count each run's raw items, valid items, and the distinct tracks and playlists among the valid items."""
    is_valid = col("valid")
    counts = (
        explode_items(assemble_fetches(pages, ["valid", "track_id"], rules))
        .groupBy("run_ts")
        .agg(
            count("*").alias("raw_items"),
            count_if(is_valid).alias("rows_offered"),
            count_distinct(when(is_valid, col("track_id"))).alias("unique_tracks"),
            count_distinct(when(is_valid, col("playlist_id"))).alias("playlists"),
        )
    )
    return combine_summaries(["run_ts"], counts, pages.select("run_ts")).fillna(0)


def find_incomplete_fetches(
    hits: DataFrame, pages: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return playlists that were not fully fetched in their latest run, with the offset a retry should resume from."""
    listed = build_fetch_list(hits, rules).select(*FETCH_KEY, "follower_count")
    latest = last_per_key(listed, ["playlist_id"], ["run_ts"]).join(
        compute_fetch_status(pages, rules), list(FETCH_KEY), "left"
    )
    return latest.filter(~col("status").eqNullSafe("complete")).select(
        "playlist_id",
        "run_ts",
        ifnull("status", lit("not_fetched")).alias("reason"),
        zeroifnull("stop_offset").alias("resume_offset"),
        "follower_count",
    )
