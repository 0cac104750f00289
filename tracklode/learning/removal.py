"""Predict the probability that a track is removed from a playlist."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log2,
    row_number,
    zeroifnull,
)

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import (
    PAIR_KEY,
    daily_window,
    build_membership_timeline,
)
from tracklode.learning.linear import fit_linear, is_held_out
from tracklode.operators.joins import lookup_join
from tracklode.sources.schemas import PLAYLIST_TRACKS, PLAYLISTS
from tracklode.sources.workspace import materialize

# Smoothing prior: a playlist with no history gets a turnover rate of 1 / _PRIOR_TRACKS.
_PRIOR_TRACKS = 10


def predict_removals(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the probability of removal by the next observed day, and the outcome, for entries of held-out playlists.

    The logistic regression uses only data available on the entry's day. Features are coarsely binned,
    so entries aggregate into a weighted training set whose size does not grow with the number of
    entries, and each optimizer iteration scans only that set.
    """
    history = materialize(
        build_membership_timeline(entries.select(*PLAYLIST_TRACKS.key)).select(
            *PLAYLIST_TRACKS.key,
            "size",
            "added",
            "removed",
            row_number().over(daily_window(*PAIR_KEY)).alias("sightings"),
        )
    )
    window = daily_window("playlist_id")
    turnover = (
        history.groupBy(*PLAYLISTS.key)
        .agg(count_if("added").alias("new"), count("added").alias("compared"))
        .select(
            *PLAYLISTS.key,
            (
                (F.sum("new").over(window) + 1)
                / (F.sum("compared").over(window) + _PRIOR_TRACKS)
            ).alias("turnover"),
        )
    )
    features = {
        "turnover": log2("turnover") * 3,
        "first_day": col("added").isNull(),
        "tenure": log2("sightings"),
        "length": log2("size") / 2,
        "popularity": col("popularity") / 5,
        "unrated": col("popularity").isNull(),
    }
    labelled = lookup_join(
        history.filter(col("removed").isNotNull()), turnover, PLAYLISTS.key
    )
    features_df = with_track(labelled, tracks, "popularity", how="left").select(
        *PLAYLIST_TRACKS.key,
        "removed",
        *(
            zeroifnull(floor(value.cast("double"))).alias(name)
            for name, value in features.items()
        ),
    )
    train_df = materialize(
        features_df.filter(~is_held_out("playlist_id"))
        .groupBy(col("removed").cast("double").alias("label"), *features)
        .agg(count("*").alias("weight"))
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        probability = lit(0.5 if min_label is None else min_label)
    else:
        estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
        probability = 1 / (1 + exp(-fit_linear(estimator, train_df, list(features))))
    holdout_df = features_df.filter(is_held_out("playlist_id"))
    return holdout_df.select(
        *PLAYLIST_TRACKS.key, "removed", probability.alias("removal_probability")
    )
