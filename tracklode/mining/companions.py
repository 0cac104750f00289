"""Track and artist co-occurrence, based on each playlist's latest snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    count_distinct,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
)

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import get_current_pairs
from tracklode.operators.cooccurrence import frequent_pairs, top_cooccurring_items
from tracklode.operators.joins import lookup_join, tiled_join, union_all
from tracklode.operators.ranking import with_unique_id
from tracklode.sources.workspace import materialize


def top_cooccurring_tracks(
    entries: DataFrame, count: int = 10, min_playlists: int = 3
) -> DataFrame:
    """For each track, return the tracks that share the most playlists with it. Less frequent tracks win ties."""
    memberships = materialize(get_current_pairs(entries).toDF("group", "item"))
    return top_cooccurring_items(memberships, count, min_playlists).select(
        col("a").alias("track_id"),
        "place",
        col("b").alias("companion_id"),
        col("shared").alias("shared_playlists"),
        (col("shared") / sqrt(col("groups_a").cast("double") * col("groups_b"))).alias(
            "cosine"
        ),
    )


def _artist_sort_key(end: str) -> Column:
    """Build a struct for one artist of a pair that sorts by ascending playlist count."""
    fields = {"playlists": f"groups_{end}", "id": f"id_{end}", "item": end}
    return struct(*(col(column).alias(name) for name, column in fields.items()))


def frequent_artist_sets(
    entries: DataFrame, tracks: DataFrame, min_playlists: int = 10
) -> DataFrame:
    """Return artist pairs and triples that co-occur in at least `min_playlists` playlists, with support and lift.

    A triple is the union of two frequent pairs that share its least frequent artist, so triples are
    mined as pairs of pairs. Playlist bitmaps prune infrequent candidates before any shuffle.
    FP-growth is unsuitable because it has no itemset size limit and would enumerate every subset of
    a frequently copied playlist.
    """
    playlist_tracks = with_track(
        get_current_pairs(entries),
        tracks.filter(col("artist_id").isNotNull()),
        "artist_id",
    )
    # Use numeric surrogate keys for playlists, artists and memberships so join fan-out does not repeat long ids.
    memberships = materialize(
        playlist_tracks.select("playlist_id", "artist_id").distinct()
    )
    playlists = with_unique_id(memberships.select("playlist_id").distinct(), "group")
    artists = with_unique_id(memberships.select("artist_id").distinct(), "item")
    encoded_memberships = lookup_join(
        lookup_join(memberships, playlists, ["playlist_id"]), artists, ["artist_id"]
    )
    memberships_with_id = with_unique_id(
        encoded_memberships.select("group", "item"), "meeting"
    )
    baskets = memberships_with_id.drop("meeting")
    pairs = frequent_pairs(baskets, min_playlists)
    for end in "ab":
        pairs = lookup_join(pairs, artists.toDF(f"id_{end}", end), [end])
    pairs = pairs.select(
        sort_array(array(_artist_sort_key("a"), _artist_sort_key("b"))).alias(
            "artists"
        ),
        "shared",
    )
    pairs = with_unique_id(pairs, "pair")
    pair_items = pairs.select(
        "pair",
        col("artists.item")[0].alias("rarer"),
        col("artists.item")[1].alias("item"),
    )
    candidate_occurrences = tiled_join(
        pair_items, memberships_with_id.withColumnRenamed("item", "rarer"), ["rarer"]
    )
    occurrences = lookup_join(
        candidate_occurrences, baskets, ["group", "item"], "left_semi"
    ).select(col("meeting").alias("group"), col("pair").alias("item"))
    triples = frequent_pairs(materialize(occurrences), min_playlists)
    for end in "ab":
        triples = lookup_join(
            triples, pairs.select("pair", "artists").toDF(end, f"artists_{end}"), [end]
        )
    itemsets = union_all(
        pairs.drop("pair"),
        triples.select(
            array_union("artists_a", "artists_b").alias("artists"), "shared"
        ),
    ).withColumn("baskets", baskets.agg(count_distinct("group")).scalar())

    artist_ids = sort_array("artists.id")
    support = col("shared") / col("baskets")
    # Multiply in sorted order so floating-point rounding does not depend on the generated pair ids.
    playlist_counts = sort_array("artists.playlists")
    expected_support = aggregate(
        playlist_counts, lit(1.0), lambda acc, x: acc * x / col("baskets")
    )
    return itemsets.select(
        *(
            get(artist_ids, index).alias(f"artist_{suffix}")
            for index, suffix in enumerate("abc")
        ),
        col("shared").alias("playlists"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
