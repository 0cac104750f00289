"""Document quality classifier using kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel over document statistics
with a fixed-size linear model. The normal equations are additive, so each partition computes partial sums
and only the aggregated system is solved on the driver. Training rows are never sampled or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    col,
    posexplode,
    stddev_pop,
)

from tracklode.llm.frames import aggregate_valid_labels, encode_utf8
from tracklode.llm.statistics import as_matrix, ratio_matrix, ratios, text_statistics
from tracklode.operators.joins import lookup_join
from tracklode.sources.workspace import materialize

THRESHOLD = 0.7

# Ridge scores are clipped to [-1, 2] and grouped into bins of this width before calibration.
_CALIBRATION_STEP = 0.001
# Lower bound on the standard deviation, so scaling does not over-amplify near-constant measures.
_MIN_STDDEV = 0.05
# Target rows per partition. Each partition emits a full matrix, so it needs enough rows to amortize that cost.
_PARTITION_ROWS = 20_000


@dataclass(frozen=True)
class TrainingConfig:
    """Number of random Fourier `features`, kernel `bandwidth` in standard deviations, and ridge `penalty`."""

    features: int = 384
    bandwidth: float = 4.0
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel. The last feature is a bias term of 1."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), num_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, measures: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (measures - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(measures))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and a monotonic calibration curve that maps ridge scores to the positive label rate."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    good_shares: np.ndarray

    def score(self, measures: np.ndarray) -> pa.Array:
        """Return each row's calibrated score, rounded to six decimals. All-zero rows (texts with no words) score 0."""
        calibrated = np.interp(
            self.features(measures) @ self.weights, self.ridge_scores, self.good_shares
        )
        return pa.array(np.where(measures.any(axis=1), calibrated.round(6), 0.0))


def score_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the `quality` label is 1, for every input row.

    The score depends only on the text. All of `labels` is used for training, so exclude any holdout set
    first. Null labels are ignored and multiple labels for one id are averaged. Texts with no words score 0.
    If no document is labelled, all other texts score 1.
    """
    measures_df = materialize(_compute_measures(docs))
    model = fit(measures_df, labels, training)

    def score_batch(measures: pa.Array) -> pa.Array:
        return model.score(as_matrix(measures))

    return measures_df.select(
        "doc_id", arrow_udf(score_batch, "double")("measures").alias("score")
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return rows whose `score_quality` score is at least `threshold`, preserving all columns and duplicates.

    Text statistics are computed twice, once for training and once for filtering, to avoid shuffling the texts.
    """
    model = fit(_compute_measures(docs), labels, training)

    def score_batch(texts: pa.Array) -> pa.Array:
        return model.score(ratio_matrix(texts))

    return docs.filter(
        arrow_udf(score_batch, "double")(encode_utf8("text")) >= threshold
    )


def fit(
    measures_df: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on rows of `doc_id` and `measures`. Return an accept-all model if no labelled document has words."""
    labelled_df = materialize(
        lookup_join(
            measures_df, aggregate_valid_labels(labels, "quality"), ["doc_id"]
        ).select("measures", "label")
    )
    train_df = labelled_df.filter(array_max("measures") > 0)
    by_measure = train_df.select(posexplode("measures")).groupBy("pos")
    measure_stats = np.array(
        sorted(by_measure.agg(F.count("*"), avg("col"), stddev_pop("col")).collect())
    )
    if not len(measure_stats):
        return _accept_all_model()
    _, row_counts, means, stddevs = measure_stats.T
    bandwidths = training.bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    feature_map = FourierFeatures.draw(
        means, bandwidths, training.features, training.seed
    )

    gram, moment = normal_equations(
        train_df.coalesce(int(row_counts[0]) // _PARTITION_ROWS + 1), feature_map
    )
    inverse = np.linalg.inv(gram + training.penalty * np.eye(len(gram)))
    weights = inverse @ moment
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(
            _leave_one_out_scores(train_df, feature_map, weights, inverse)
        ),
    )


def fit_isotonic_curve(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (x, sum of y, count) points with the pool adjacent violators algorithm.

    Returns the x and y coordinates of both endpoints of each pool, for interpolation.
    """
    pools = []
    for x, total, count in sorted(points):
        start = x
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            start, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((start, x, total, count))
    starts, ends, totals, counts = np.array(pools).T
    return np.column_stack([starts, ends]).ravel(), np.repeat(totals / counts, 2)


def _compute_measures(docs: DataFrame) -> DataFrame:
    counts_df = docs.select("doc_id", text_statistics("text").alias("counts"))
    return counts_df.select(
        "doc_id", array(*ratios(col("counts")).values()).alias("measures")
    )


def _accept_all_model() -> QualityModel:
    """Build a fallback model whose calibration curve is the constant 1."""
    ones = np.ones(len(ratios(col("counts"))))
    return QualityModel(
        FourierFeatures.draw(ones, ones, 1, seed=0),
        np.zeros(2),
        np.zeros(1),
        np.ones(1),
    )


def normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y by summing within each partition, then aggregating by matrix cell in a shuffle."""
    dim = len(feature_map.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim + 1))
        for batch in batches:
            features = feature_map(as_matrix(batch["measures"]))
            sums[:, :dim] += features.T @ features
            sums[:, dim] += features.T @ batch["label"].to_numpy()
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})

    partial_sums_df = train_df.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros((dim, dim + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    upper = sums[:, :dim]
    return upper + np.triu(upper, 1).T, sums[:, dim]


def _leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list:
    """Return the label sum and row count for each bin of leave-one-out ridge scores.

    These scores have a closed form, so all labels can be used for both training and out-of-sample calibration.
    """

    def score_batch(measures: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(as_matrix(measures))
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        scores = (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(
            np.round(scores.clip(-1, 2) / _CALIBRATION_STEP) * _CALIBRATION_STEP
        )

    scored_df = train_df.select(
        arrow_udf(score_batch, "double")("measures", "label").alias("score"), "label"
    )
    return scored_df.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
