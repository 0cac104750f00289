"""Recommend additional tracks for playlists."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from tracklode.catalog.membership import PAIR_KEY, get_distinct_pairs
from tracklode.functions.binding import evaluate_once
from tracklode.functions.numbers import hash_bucket
from tracklode.operators.joins import lookup_join, repartition_for_fanout, union_all
from tracklode.operators.ranking import number_rows, top_n_per_key
from tracklode.operators.similarity import minhash_buckets
from tracklode.session import run_concurrently
from tracklode.sources.workspace import materialize


class LshConfig(NamedTuple):
    """MinHash LSH settings for bucketing similar playlists, using `bands` bands of `rows` hashes each.

    A track is frequent in a bucket if it is in at least 1 / `one_in` of its playlists, and in at least `min_holders`.
    """

    bands: int
    rows: int
    one_in: int
    min_holders: int


class RankedTrackIndex(NamedTuple):
    """Playlist contents with each track id encoded as its much more compact frequency `rank` from `chart`.

    `ranked` has a row per playlist and track. `lists` has the same `ranks` in arrays, with the playlist's `size`.
    """

    chart: DataFrame
    ranked: DataFrame
    lists: DataFrame


HIGH_SIMILARITY_LSH = LshConfig(bands=24, rows=3, one_in=2, min_holders=1)
LOW_SIMILARITY_LSH = LshConfig(bands=16, rows=1, one_in=8, min_holders=2)

_RANKS_PER_ROW = 1024

# Maximum total playlist size for which a bucket's tracks are collected and counted in a single row.
_GATHERED_RANKS = 100_000

# Sum votes as fixed-point integers so that ties do not depend on row order.
_VOTE_SCALE = 10**12


def suggest_tracks(pairs: DataFrame, count: int = 10) -> DataFrame:
    """Recommend the top `count` tracks not already in each playlist, given distinct playlist-track pairs.

    The score sums three signals: votes from highly similar playlists, votes from playlists with
    some tracks in common, and the track's overall frequency.
    """
    pairs = materialize(pairs.select(*PAIR_KEY))
    playlist_count = pairs.agg(count_distinct("playlist_id")).scalar()
    track_index = _build_ranked_index(pairs)
    key = ["playlist_id", "rank"]
    high_similarity_votes, low_similarity_votes = run_concurrently(
        pairs.sparkSession,
        lambda: compute_bucket_votes(pairs, HIGH_SIMILARITY_LSH, track_index),
        lambda: compute_bucket_votes(pairs, LOW_SIMILARITY_LSH, track_index),
    )
    votes = zeroifnull(F.sum(floor(col("vote") * _VOTE_SCALE))) / _VOTE_SCALE
    scored = (
        union_all(
            high_similarity_votes,
            low_similarity_votes,
            _get_popular_candidates(track_index, count),
        )
        .groupBy(key)
        .agg(votes.alias("votes"), F.max("holders").alias("holders"))
        .join(track_index.ranked, key, "left_anti")
        .select(*key, (col("votes") + col("holders") / playlist_count).alias("score"))
    )
    top_tracks = top_n_per_key(scored, ["playlist_id"], [desc("score"), "rank"], count)
    return lookup_join(top_tracks, track_index.chart, ["rank"]).select(
        "playlist_id", "place", "track_id", "score"
    )


def is_hidden() -> Column:
    """Return whether a pair is held out: its playlist and track ids end in the same character (about 1 in 60)."""
    return substring("playlist_id", -1, 1) == substring("track_id", -1, 1)


def suggest_with_holdout(entries: DataFrame, count: int = 10) -> DataFrame:
    """Recommend tracks without using the held-out pairs. `is_hidden` flags suggestions that match a held-out pair."""
    pairs = materialize(get_distinct_pairs(entries))
    holdout = pairs.filter(is_hidden()).withColumn("is_hidden", lit(True))
    suggestions = suggest_tracks(pairs.filter(~is_hidden()), count)
    flagged = suggestions.join(holdout, list(PAIR_KEY), "left").fillna(
        {"is_hidden": False}
    )
    return flagged.select(*suggestions.columns, "is_hidden")


def compute_bucket_votes(
    pairs: DataFrame, config: LshConfig, track_index: RankedTrackIndex | None = None
) -> DataFrame:
    """Compute votes for the frequent tracks in each playlist's LSH buckets, with their global `rank` and `holders`.

    A bucket's frequent track count is at most `one_in` times its mean playlist size, so votes scale linearly
    with entries, even if a third of all playlists are identical. No track pairs are generated.
    """
    track_index = track_index or _build_ranked_index(pairs)
    buckets = minhash_buckets(
        pairs.toDF("set", "item"), config.bands, config.rows
    ).withColumnRenamed("set", "playlist_id")
    # The same playlists often collide in many bands. Deduplicate these buckets and increase their weight.
    distinct_buckets = (
        buckets.groupBy("bucket")
        .agg(bit_xor(xxhash64("playlist_id")).alias("members"))
        .groupBy("members")
        .agg(
            F.min("bucket").alias("bucket"),
            F.pow(F.count("*") / config.bands, 1 / config.rows).alias("likeness"),
        )
    )
    members = materialize(
        lookup_join(buckets, distinct_buckets, ["bucket"]).select(
            "bucket", "playlist_id", "sets", "likeness"
        )
    )
    support = col("inside")
    bucket_size = col("sets")
    frequent_tracks = _count_bucket_support(track_index.lists, members).filter(
        (support * config.one_in >= bucket_size)
        & support.between(config.min_holders, bucket_size - 1)
    )
    candidates = lookup_join(
        frequent_tracks, track_index.chart.drop("track_id"), ["rank"]
    )
    vote = col("likeness") * support / (bucket_size - 1)
    return lookup_join(members, candidates, ["bucket", "sets"]).select(
        "playlist_id", "rank", "holders", vote.alias("vote")
    )


def _build_ranked_index(pairs: DataFrame) -> RankedTrackIndex:
    track_counts = pairs.groupBy("track_id").agg(F.count("*").alias("holders"))
    track_ranks = number_rows(track_counts, [desc("holders"), "track_id"], "rank")
    track_ranks = materialize(
        track_ranks.withColumn(
            "rank", col("rank").cast("int" if pairs.count() < 2**31 else "long")
        )
    )
    ranked = materialize(
        lookup_join(pairs, track_ranks, ["track_id"]).select("playlist_id", "rank")
    )
    sizes = pairs.groupBy("playlist_id").agg(F.count("*").alias("size"))
    chunk_id = hash_bucket(ceil(col("size") / _RANKS_PER_ROW), "rank").alias("piece")
    chunks = lookup_join(ranked, sizes, ["playlist_id"]).groupBy(
        "playlist_id", "size", chunk_id
    )
    return RankedTrackIndex(
        track_ranks,
        ranked,
        materialize(chunks.agg(sort_array(collect_list("rank")).alias("ranks"))),
    )


def _count_bucket_support(rank_lists: DataFrame, members: DataFrame) -> DataFrame:
    """Count the playlists in each `bucket` that contain each track `rank`, as the `inside` column.

    Small buckets collect their ranks into one sorted array and run-length encode it, which avoids shuffling
    their many rare tracks as rows. Large buckets are exploded and aggregated across many tasks.
    """
    member_sizes = lookup_join(
        members, rank_lists.select("playlist_id", "size").distinct(), ["playlist_id"]
    )
    large_buckets = materialize(
        member_sizes.groupBy("bucket")
        .agg(F.sum("size").alias("n"))
        .filter(col("n") > _GATHERED_RANKS)
    )

    def join_bucket_ranks(how: str) -> DataFrame:
        return lookup_join(
            rank_lists,
            lookup_join(members, large_buckets, ["bucket"], how),
            ["playlist_id"],
        )

    ranks = col("ranks")
    rank_count = size("ranks")
    run_boundaries = F.filter(
        sequence(lit(0), rank_count),
        lambda i: ~get(ranks, i).eqNullSafe(get(ranks, i - 1)),
    )

    def run_length_encode(boundaries: Column) -> Column:
        def encode_run(stop: Column, index: Column) -> Column:
            return struct(
                ranks[stop - 1].alias("rank"),
                (stop - boundaries[index]).cast("long").alias("inside"),
            )

        return transform(F.slice(boundaries, 2, rank_count), encode_run)

    collected = join_bucket_ranks("left_anti").groupBy("bucket", "sets")
    collected = collected.agg(sort_array(flatten(collect_list(ranks))).alias("ranks"))
    exploded = join_bucket_ranks("left_semi").select(
        "bucket", "sets", explode(ranks).alias("rank")
    )
    large_counts = exploded.groupBy(exploded.columns).agg(F.count("*").alias("inside"))
    return union_all(
        collected.select(
            "bucket", "sets", inline(evaluate_once(run_boundaries, run_length_encode))
        ),
        large_counts,
    )


def _get_popular_candidates(track_index: RankedTrackIndex, count: int) -> DataFrame:
    """Return enough top-ranked tracks per playlist to include the `count` most frequent ones it does not contain.

    Any other track without votes scores below these, so pruning it does not change the top suggestions.
    """
    top_rank_count = size(F.filter("ranks", lambda rank: rank <= col("size") + count))
    depths = track_index.lists.groupBy("playlist_id").agg(
        (F.sum(top_rank_count) + count).alias("depth")
    )
    # A playlist that contains most tracks needs a long range of ranks, so split the range into chunks.
    chunks = depths.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    )
    ranks = sequence("start", least("depth", col("start") + _RANKS_PER_ROW - 1))
    candidates = repartition_for_fanout(chunks, "playlist_id", "start").select(
        "playlist_id", explode(ranks).alias("rank")
    )
    return lookup_join(candidates, track_index.chart, ["rank"]).select(
        "playlist_id", "rank", "holders"
    )
