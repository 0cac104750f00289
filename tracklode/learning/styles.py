"""Cluster playlists into styles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    xxhash64,
)

from tracklode.catalog.facts import with_track
from tracklode.catalog.membership import get_distinct_pairs
from tracklode.functions.numbers import nonzero_stddev
from tracklode.learning.linear import feature_vector, round_fitted_value
from tracklode.sources.workspace import materialize

_FEATURE_COLUMNS = ("avg_duration_ms", "avg_popularity", "explicit_share")

_CELLS_PER_STDDEV = 32

# K-means samples its initial centroids per partition, so fixed partitioning makes the result reproducible.
_CELL_PARTITIONS = 8


def playlist_styles(
    entries: DataFrame, tracks: DataFrame, num_clusters: int = 8
) -> DataFrame:
    """Cluster playlists by the standardised mean duration, popularity and explicitness of their tracks.

    K-means is fitted to fine grid cells weighted by playlist count, so an iteration costs about the same for
    any number of playlists. Each playlist is then assigned to the centroid nearest its unbinned features.
    """
    playlists = materialize(
        with_track(
            get_distinct_pairs(entries), tracks, "duration_ms", "popularity", "explicit"
        )
        .groupBy("playlist_id")
        .agg(avg("duration_ms"), avg("popularity"), avg(col("explicit").cast("int")))
        .toDF("playlist_id", *_FEATURE_COLUMNS)
        .dropna()
    )
    feature_stats = playlists.agg(
        *(array(avg(name), nonzero_stddev(name)) for name in _FEATURE_COLUMNS)
    ).first()
    scaled_features = [
        (
            (col(name) - round_fitted_value(mean))
            * (_CELLS_PER_STDDEV / round_fitted_value(stddev))
            if stddev
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    ]
    if not any(stddev for _, stddev in feature_stats):
        return playlists.withColumn("cluster", lit(0))

    grid_cells = (
        playlists.groupBy(
            *(
                F.round(value).alias(name)
                for name, value in zip(_FEATURE_COLUMNS, scaled_features)
            )
        )
        .agg(count("*").alias("weight"))
        .repartition(_CELL_PARTITIONS, xxhash64(*_FEATURE_COLUMNS))
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    estimator = KMeans(
        k=num_clusters,
        weightCol="weight",
        seed=0,
        maxIter=100,
        tol=_CELLS_PER_STDDEV / 50,
    )
    centroids = estimator.fit(
        grid_cells.select("weight", feature_vector(_FEATURE_COLUMNS))
    ).clusterCenters()
    distances = array(
        *(
            sum(
                (x - round_fitted_value(c)) ** 2
                for x, c in zip(scaled_features, centroid)
            )
            for centroid in sorted(map(tuple, centroids))
        )
    )
    return playlists.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
