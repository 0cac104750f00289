"""Predict track popularity to impute values missing from the source."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    log1p,
    when,
    year,
    zeroifnull,
)

from tracklode.catalog.dimensions import get_latest_artist_lookups
from tracklode.learning.linear import fit_linear, is_held_out
from tracklode.operators.joins import lookup_join
from tracklode.sources.workspace import materialize

_LOWEST, _MIDDLE, _HIGHEST = 0.0, 50.0, 100.0


def predict_popularity(
    tracks: DataFrame, entries: DataFrame, artist_details: DataFrame
) -> DataFrame:
    """Return the ridge regression prediction and stored popularity for each held-out or unlabelled track."""
    labelled = tracks.withColumn(
        "label", when(~is_held_out("track_id"), col("popularity").cast("long"))
    )
    track_counts = entries.groupBy("track_id").agg(
        count_distinct("playlist_id").alias("playlists"), count("*").alias("entries")
    )
    latest_artist_details = get_latest_artist_lookups(artist_details).withColumnRenamed(
        "popularity", "fame"
    )
    artist_stats = (
        labelled.groupBy("artist_id")
        .agg(F.sum("label").alias("label_sum"), count("label").alias("labels"))
        .join(latest_artist_details, "artist_id", "left")
    )
    # Leave-one-out target encoding by artist. Exclude the track's own label to prevent target leakage.
    other_label_count = col("labels") - col("label").isNotNull().cast("int")
    other_label_sum = col("label_sum") - zeroifnull("label")
    features = {
        "reach": log1p("playlists"),
        "exposure": log1p("entries"),
        "unlisted": col("playlists").isNull(),
        "fame": col("fame"),
        "fame_unknown": col("fame").isNull(),
        "following": log1p("follower_count"),
        "following_unknown": col("follower_count").isNull(),
        "sibling_mean": other_label_sum / (other_label_count + 1),
        "sibling_weight": other_label_count / (other_label_count + 1),
        "recent": col("release_year") > year("first_seen_at") - 3,
        "explicit": col("explicit"),
    }
    features_df = materialize(
        lookup_join(
            labelled.join(track_counts, "track_id", "left"),
            artist_stats,
            ["artist_id"],
            "left",
        ).select(
            "track_id",
            col("popularity").alias("actual_popularity"),
            "label",
            *(
                zeroifnull(value.cast("double")).alias(name)
                for name, value in features.items()
            ),
        )
    )
    train_df = features_df.filter(col("label").isNotNull())
    if train_df.isEmpty():
        prediction = lit(_MIDDLE)
    else:
        prediction = fit_linear(
            LinearRegression(regParam=0.01, solver="normal"), train_df, list(features)
        )
    clipped = least(greatest(prediction, lit(_LOWEST)), lit(_HIGHEST)).alias(
        "predicted_popularity"
    )
    return features_df.filter(col("label").isNull()).select(
        "track_id", "actual_popularity", clipped
    )
