"""Parse search pages into hits. A hit is one playlist in the results for one search phrase.

Spark does not preserve row order, so the collection order is stored in explicit columns:
`run_ts`, then the phrase's `query_rank`, then the hit's `result_pos` in the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    is_variant_null,
    max_by,
    posexplode_outer,
    struct,
    to_date,
    when,
)

from tracklode.functions.text import UNKNOWN, null_if_empty
from tracklode.functions.variants import get_variant_field, parse_json_array
from tracklode.ingest.rules import DEFAULT_RULES, LoadRules
from tracklode.operators.joins import combine_summaries
from tracklode.operators.ranking import last_per_key, top_n_per_key
from tracklode.sources.schemas import PLAYLISTS, SEARCH_PAGES

HIT_ORDER = ("run_ts", "query_rank", "result_pos")
PLAYLIST_FIELDS = (
    "playlist_name",
    "owner",
    "follower_count",
    "total_tracks",
    "category",
)
EXTENDED_PLAYLIST_FIELDS = (
    "playlist_description",
    "owner_id",
    "playlist_url",
    "search_query",
)

# Unlike typed fields, variants distinguish a missing key from a JSON null.
_HIT_SCHEMA = "id string, name variant, description string, url string, owner variant, followers variant, tracks variant"


def parse_page_hits(body: Column | str) -> Column:
    """Parse a response body into an array of hits, or null if it cannot be parsed."""
    return parse_json_array(body, ["playlists", "items"], _HIT_SCHEMA)


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its parsed `hits` and deduplicate by page key."""
    return (
        pages.withColumn("hits", parse_page_hits("body"))
        .drop("body")
        .dropDuplicates(list(SEARCH_PAGES.key))
    )


def explode_hits(parsed: DataFrame) -> DataFrame:
    """Flatten parsed pages to one row per hit. `fault` holds the validation error, or null for a valid hit."""
    hit = col("hit")
    error = when(hit.isNull(), "hit is null").when(
        null_if_empty(hit["id"]).isNull(), "id is missing or empty"
    )
    for field in ("owner", "followers", "tracks"):
        error = error.when(is_variant_null(hit[field]), f"{field} is null")
    # A non-outer explode adds a filter on the array, which would parse every body again.
    exploded = parsed.select(
        "run_ts",
        "query_rank",
        "query",
        posexplode_outer("hits").alias("result_pos", "hit"),
    )
    return exploded.filter(col("result_pos").isNotNull()).select(
        *HIT_ORDER,
        null_if_empty(hit["id"]).alias("playlist_id"),
        get_variant_field(hit["name"], "$", "string", absent=UNKNOWN).alias(
            "playlist_name"
        ),
        get_variant_field(
            hit["owner"], "$.display_name", "string", absent=UNKNOWN
        ).alias("owner"),
        get_variant_field(hit["followers"], "$.total", "int", absent=0).alias(
            "follower_count"
        ),
        get_variant_field(hit["tracks"], "$.total", "int", absent=0).alias(
            "total_tracks"
        ),
        col("query").alias("category"),
        hit["description"].alias("playlist_description"),
        get_variant_field(hit["owner"], "$.id", "string").alias("owner_id"),
        hit["url"].alias("playlist_url"),
        col("query").alias("search_query"),
        to_date("run_ts").alias("snapshot_date"),
        error.alias("fault"),
    )


def get_valid_hits(pages: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return the hits to load. Invalid hits are dropped individually but still count towards the per-phrase limit."""
    hits = (
        explode_hits(parse_search_pages(pages))
        .filter(col("fault").isNull())
        .drop("fault")
    )
    return (
        hits
        if rules.hits_per_phrase is None
        else hits.filter(col("result_pos") < rules.hits_per_phrase)
    )


def get_latest_daily_hits(hits: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of the latest hit per playlist and day, which determines the daily snapshot."""
    return last_per_key(
        hits.select(*PLAYLISTS.key, *HIT_ORDER, *fields), PLAYLISTS.key, HIT_ORDER
    )


def build_fetch_list(hits: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Return the playlists to fetch in each run, with `first_hit` as the sort key and attributes from the last hit.

    If the rules limit the playlists per run, `fetch_rank` is the 1-based rank of each selected playlist.
    """
    hit_order = struct("query_rank", "result_pos")
    playlists = (
        hits.groupBy("run_ts", "playlist_id")
        .agg(
            F.min(hit_order).alias("first_hit"),
            count("*").alias("hit_count"),
            max_by(
                struct("category", "playlist_name", "follower_count"), hit_order
            ).alias("last_hit"),
        )
        .select("run_ts", "playlist_id", "first_hit", "last_hit.*", "hit_count")
    )
    if rules.playlists_per_run is None:
        return playlists
    selected = top_n_per_key(
        playlists, ["run_ts"], ["first_hit"], rules.playlists_per_run
    )
    return selected.withColumnRenamed("place", "fetch_rank")


def compute_search_phrase_stats(pages: DataFrame) -> DataFrame:
    """Compute page, hit and playlist counts per search phrase, to show which phrases justify their request cost."""
    parsed = parse_search_pages(pages)
    hits = (
        explode_hits(parsed)
        .filter(col("fault").isNull())
        .withColumnRenamed("search_query", "query")
    )
    hit_counts = hits.groupBy("query", "playlist_id").agg(count("*").alias("hits"))
    phrase_counts = hit_counts.groupBy("playlist_id").agg(
        count("*").alias("phrases"), F.min("query").alias("query")
    )
    return combine_summaries(
        ["query"],
        parsed.groupBy("query").agg(
            count("*").alias("pages"),
            count_if(col("hits").isNull()).alias("unreadable_pages"),
        ),
        hit_counts.groupBy("query").agg(
            F.sum("hits").alias("valid_hits"), count("*").alias("playlists")
        ),
        phrase_counts.filter(col("phrases") == 1)
        .groupBy("query")
        .agg(count("*").alias("exclusive_playlists")),
        get_latest_daily_hits(hits, "query")
        .groupBy("query")
        .agg(count("*").alias("snapshots_won")),
    ).fillna(0)
