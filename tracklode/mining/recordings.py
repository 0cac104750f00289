"""Entity resolution for tracks: find ids that are the same recording or versions of the same song."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    ifnull,
    inline,
    least,
    length,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tracklode.catalog.tracks import with_clean_names
from tracklode.functions.binding import evaluate_once
from tracklode.functions.text import UNKNOWN, clean_name, null_if_empty
from tracklode.functions.titles import (
    strip_version_labels,
    typo_likelihood,
    slips,
    version_kind,
    strip_accents,
    hash_word_contexts,
)
from tracklode.operators.components import star_edges, assign_clusters
from tracklode.operators.joins import lookup_join, tiled_join, union_all
from tracklode.operators.ranking import last_per_key
from tracklode.sources.workspace import materialize

_CLEAN_NAMES = ["track_name_clean", "artist_name_clean"]

# A spelling at least this many times rarer than another may be a typo even if it appears in several titles.
_TITLES_PER_TYPO = 100


def _is_known_artist(clean_artist_name: Column) -> Column:
    return ~clean_artist_name.isin("", UNKNOWN.lower())


def find_duplicates(tracks: DataFrame) -> DataFrame:
    """Return each track that shares its cleaned title and artist with another, with the smallest id as canonical."""
    cleaned_tracks = materialize(
        with_clean_names(tracks).select("track_id", *_CLEAN_NAMES)
    )
    groups = (
        cleaned_tracks.filter(
            (col("track_name_clean") != "") & (col("artist_name_clean") != "")
        )
        .groupBy(_CLEAN_NAMES)
        .agg(
            F.min("track_id").alias("canonical_track_id"),
            count("*").alias("track_count"),
        )
        .filter(col("track_count") > 1)
    )
    return lookup_join(cleaned_tracks, groups, _CLEAN_NAMES)


def duplicate_groups(tracks: DataFrame) -> DataFrame:
    """Like `find_duplicates`, but return one row per group with an array of its track ids.

    Each group must fit in a single row. Use `find_duplicates` if one title may have millions of ids.
    """
    ids_by_name = (
        with_clean_names(tracks)
        .groupBy(_CLEAN_NAMES)
        .agg(sort_array(collect_list("track_id")).alias("ids"))
    )
    # A single combined predicate cannot be pushed below the aggregation, which avoids cleaning names twice.
    groups = ids_by_name.filter(least(size("ids") - 1, *map(length, _CLEAN_NAMES)) > 0)
    return groups.select(
        *_CLEAN_NAMES,
        col("ids")[0].alias("canonical_track_id"),
        size("ids").cast("long").alias("track_count"),
        col("ids").alias("track_ids"),
    )


def recording_clusters(tracks: DataFrame) -> DataFrame:
    """Assign each track to a cluster of re-releases, matched transitively by ISRC or cleaned artist and title."""
    title = col("track_name_clean")
    artist = col("artist_name_clean")
    # Cleaned names contain no ':' or '/', so match keys with different types or parts cannot collide.
    match_keys = array(
        concat(lit("code:"), null_if_empty("isrc")),
        when((title != "") & _is_known_artist(artist), concat_ws("/", artist, title)),
    )
    track_keys = materialize(
        with_clean_names(tracks).select(
            "track_id", explode(array_compact(match_keys)).alias("link")
        )
    )
    edges = star_edges(track_keys, "track_id", ["link"])
    clusters = assign_clusters(
        tracks.select("track_id"), "track_id", edges, order=["track_id"]
    )
    return clusters.withColumnsRenamed(
        {"family": "cluster_id", "family_size": "cluster_size"}
    )


def track_versions(tracks: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Link remixes, live versions, edits and spelling variants to the original track of their song.

    Tracks by the same artist (matched by id or name) are one song if their titles match after removing version
    labels, accents, whitespace and punctuation, or differ by a typo that scores at least `min_score`.
    The original is the earliest release without a version label. Returns one row for every other track
    of a song, with its `version_type` relative to the original and a `score`: 1 if the normalized titles
    match, and otherwise the lowest typo score in the song's cluster.
    """
    parsed_tracks = materialize(_parse_titles(tracks)).withColumn(
        "letters", translate("plain", " _", "")
    )
    artist_titles = parsed_tracks.filter(col("plain") != "").withColumn(
        "artist", explode("artists")
    )
    typo_edges = materialize(_build_typo_edges(artist_titles, min_score))
    edges = union_all(
        star_edges(artist_titles, "track_id", ["artist", "letters"]),
        typo_edges.drop("score"),
    )
    nodes = parsed_tracks.withColumns(
        {"labelled": col("kind").isNotNull(), "undated": col("year").isNull()}
    )
    songs = assign_clusters(
        nodes,
        "track_id",
        edges,
        ["labelled", "undated", "year", "first_seen_at", "track_id"],
    )
    cluster_scores = (
        typo_edges.join(songs, col("a") == col("track_id"))
        .groupBy("family")
        .agg(F.min("score").alias("score"))
    )
    originals = parsed_tracks.select(
        "track_id", struct("track_name", "title", "kind", "letters")
    ).toDF("family", "original")
    originals = originals.join(cluster_scores, "family", "left")
    fallback_type = when(col("title") == col("original.title"), "reissue").otherwise(
        "respelling"
    )
    return lookup_join(
        songs.filter(col("family") != col("track_id")), originals, ["family"]
    ).select(
        "track_id",
        "track_name",
        "artist_name",
        col("family").alias("original_track_id"),
        col("original.track_name").alias("original_name"),
        ifnull(nullif("kind", "original.kind"), fallback_type).alias("version_type"),
        col("family_size").alias("song_tracks"),
        when(col("letters") == col("original.letters"), 1.0)
        .otherwise(col("score"))
        .alias("score"),
    )


def _parse_titles(tracks: DataFrame) -> DataFrame:
    """Parse track names into a cleaned base `title`, its unaccented form `plain`, and the version label's `kind`."""
    track_name = col("track_name")
    year = col("release_year")
    artist_name_key = evaluate_once(
        strip_accents(clean_name("artist_name")),
        lambda artist: when(_is_known_artist(artist), artist),
    )
    artist_id_key = concat(lit("id:"), null_if_empty("artist_id"))
    return (
        tracks.withColumn("base", strip_version_labels(track_name))
        .withColumn("title", clean_name("base"))
        .select(
            "track_id",
            "track_name",
            "artist_name",
            "first_seen_at",
            "duration_ms",
            "title",
            strip_accents(col("title")).alias("plain"),
            when(col("base") != track_name, version_kind(track_name)).alias("kind"),
            array_compact(array(artist_name_key, artist_id_key)).alias("artists"),
            when(year > 0, year).alias("year"),
        )
    )


def _build_typo_edges(artist_titles: DataFrame, min_score: float) -> DataFrame:
    """Build edges from a track `a` with one misspelled title word to the same artist's correctly spelled track `b`.

    Words that share a deletion key are candidates. Their `score` starts from `typo_likelihood`. It increases
    for similar track durations and decreases for very different ones. It also increases if other titles use only
    one spelling, and decreases if they use both, which suggests two distinct words. Each title is linked only
    to its best match, so a typo cannot merge two songs.
    """
    variants = materialize(_word_variants(artist_titles))
    candidates = tiled_join(
        variants.toDF("slip", "a"), variants.toDF("slip", "b"), ["slip"]
    )
    a, b = col("a"), col("b")
    duration_diff_ms = F.abs(a["duration_ms"].cast("long") - b["duration_ms"])
    duration_adjustment = (
        when(duration_diff_ms <= 2_000, 0.25)
        .when(duration_diff_ms > 10_000, -0.25)
        .otherwise(0)
    )
    both_are_words = (a["titles"] > 1) & (a["titles"] * _TITLES_PER_TYPO > b["titles"])
    frequency_adjustment = (
        when(both_are_words, -0.5).when(b["titles"] > 1, 0.25).otherwise(0)
    )
    score = F.round(
        typo_likelihood(a["word"], b["word"])
        + duration_adjustment
        + frequency_adjustment,
        3,
    )
    scored_pairs = candidates.filter((a < b) & (a["word"] != b["word"])).select(
        a["track_id"], b["track_id"], score
    )
    edges = scored_pairs.toDF("a", "b", "score").filter(col("score") >= min_score)
    return last_per_key(edges, ["a"], ["score", "b"]).withColumn(
        "score", least("score", lit(1.0))
    )


def _word_variants(artist_titles: DataFrame) -> DataFrame:
    """Return rows of a deletion key (`slip`) and a title word, with the number of catalogue `titles` that use it.

    Deletion keys are generated only where an artist's titles differ in that word alone.
    """
    # Ignore labelled versions, whose durations are not representative of the original song.
    base_duration = F.min(when(col("kind").isNull(), col("duration_ms"))).alias(
        "duration_ms"
    )
    titles = artist_titles.groupBy("artist", "plain").agg(
        F.min("track_id").alias("track_id"), base_duration
    )
    words = materialize(
        titles.select(
            "artist",
            "track_id",
            "duration_ms",
            inline(hash_word_contexts(col("plain"))),
        )
    )
    word_counts = words.groupBy("word").agg(count_distinct("context").alias("titles"))
    blocking_cols = ["artist", "context"]
    blocks = words.groupBy(blocking_cols).agg(
        (F.min(xxhash64("word")) != F.max(xxhash64("word"))).alias("varies")
    )
    candidate_words = lookup_join(
        lookup_join(words, blocks.filter("varies"), blocking_cols),
        word_counts,
        ["word"],
    )
    deletion_keys = transform(
        slips(col("word")), lambda variant: xxhash64(*blocking_cols, variant)
    )
    word_struct = struct("titles", "word", "track_id", "duration_ms")
    return candidate_words.select(
        explode(deletion_keys).alias("slip"), word_struct.alias("word")
    )
