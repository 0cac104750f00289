"""Predict a playlist's category from its tracks using naive Bayes.

The vocabulary has a term for every track and artist and is too large for an in-memory model, so
the model is a DataFrame and inference is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import get_distinct_pairs
from tracklode.learning.linear import is_held_out
from tracklode.operators.joins import lookup_join, union_all
from tracklode.sources.workspace import materialize

# Weight of a term's overall frequency relative to its frequency in a category (Jelinek-Mercer smoothing).
# A term unseen in a category contributes zero to its score, so the model needs no row for it.
_SMOOTHING = 1.0

# Sum scores as fixed-point integers so that ties do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def _count_terms(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count term frequencies (`uses`) per playlist. A term is a track, an artist, or a duration bin and explicit flag."""
    terms = array(
        concat(lit("track "), "track_id"),
        concat(lit("artist "), "artist_name"),
        concat(
            lit("style "),
            floor(col("duration_ms") / 60_000),
            col("explicit").cast("string"),
        ),
    )
    return (
        with_track(
            get_distinct_pairs(entries),
            tracks,
            "artist_name",
            "duration_ms",
            "explicit",
            how="left",
        )
        .select("playlist_id", explode(terms).alias("term"))
        .filter(col("term").isNotNull())
        .groupBy("playlist_id", xxhash64("term").alias("term"))
        .agg(count("*").alias("uses"))
    )


def predict_categories(
    entries: DataFrame, playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return the predicted and latest actual category of each held-out or uncategorised playlist."""
    terms = materialize(_count_terms(entries, tracks))
    labelled = materialize(
        playlists.groupBy("playlist_id")
        .agg(max_by("category", "snapshot_date").alias("category"))
        .join(
            terms.groupBy("playlist_id").agg(F.sum("uses").alias("length")),
            "playlist_id",
        )
    )
    needs_prediction = is_held_out("playlist_id") | col("category").isNull()
    train_df = labelled.filter(~needs_prediction)
    inference_df = labelled.filter(needs_prediction).withColumnRenamed(
        "category", "actual_category"
    )

    class_stats = train_df.groupBy("category").agg(
        count("*").alias("playlists"), F.sum("length").alias("class_uses")
    )
    term_counts = (
        lookup_join(terms, train_df, ["playlist_id"])
        .groupBy("term", "category")
        .agg(F.sum("uses").alias("uses"))
    )
    term_totals = term_counts.groupBy("term").agg(F.sum("uses").alias("term_uses"))
    lift = (col("uses") / col("class_uses")) / (
        col("term_uses") / train_df.agg(F.sum("length")).scalar()
    )
    model = lookup_join(
        lookup_join(term_counts, term_totals, ["term"]), class_stats, ["category"]
    ).select(
        "term",
        "category",
        floor(log1p(lift / _SMOOTHING) * _FIXED_POINT_SCALE).alias("evidence"),
    )

    matched = lookup_join(
        lookup_join(terms, inference_df, ["playlist_id"]), model, ["term"]
    )
    majority_class = class_stats.agg(
        min_by("category", struct(-col("playlists"), "category"))
    ).scalar()
    candidates = (
        union_all(matched, inference_df.withColumn("category", majority_class))
        .groupBy(*inference_df.columns, "category")
        .agg(zeroifnull(F.sum(col("uses") * col("evidence"))).alias("evidence"))
    )
    # A playlist's terms are highly correlated, so damp their sum to avoid overconfident predictions.
    score = log("playlists") + col("evidence") / _FIXED_POINT_SCALE / sqrt("length")
    scored = materialize(
        lookup_join(candidates, class_stats, ["category"], "left").withColumn(
            "score", score
        )
    )
    predictions = scored.groupBy("playlist_id").agg(
        min_by("category", struct(-col("score"), "category")).alias(
            "predicted_category"
        ),
        F.max("score").alias("best_score"),
    )
    softmax_denominator = F.sum(
        floor(exp(col("score") - col("best_score")) * _FIXED_POINT_SCALE)
    )
    return (
        lookup_join(scored, predictions, ["playlist_id"])
        .groupBy("playlist_id", "actual_category", "predicted_category")
        .agg(zeroifnull(_FIXED_POINT_SCALE / softmax_denominator).alias("confidence"))
    )
