"""Quality rules: fixed length and repetition limits, plus isolation forests to detect other anomalies.

Random splits isolate outliers in fewer steps than inliers (Liu, Ting and Zhou,
"Isolation Forest", ICDM 2008). Anomaly thresholds are calibrated on labelled documents.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, struct, xxhash64

from tracklode.llm.frames import aggregate_valid_labels
from tracklode.llm.statistics import as_matrix, ratios, text_statistics
from tracklode.operators.joins import lookup_join
from tracklode.sources.workspace import materialize

# Each aspect (feature group) has its own forest and threshold, so harmless variation in one cannot mask
# anomalies in the other. Length is excluded so that a document is not flagged just for being long.
ASPECTS = {
    "characters": ("word_length", "symbols", "letters", "capitals"),
    "repetition": ("repeated_words", "repeated_lines", "top_word"),
}

# Decimal places for anomaly scores. Rounding also bounds the number of rows collected for calibration.
_DECIMALS = 4


@dataclass(frozen=True)
class RulesConfig:
    """Base rule limits and isolation forest parameters.

    Each tree is fitted on `tree_rows` rows drawn from a sample of at most `sample_rows` labelled documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 128
    tree_rows: int = 256
    sample_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest stored as complete binary trees, one per array row. Node i has children 2i and 2i + 1."""

    measures: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        is_inlier: np.ndarray,
        num_trees: int,
        rows_per_tree: int,
        seed: int,
    ) -> "IsolationForest":
        """Fit a forest by randomly splitting random subsamples until the inliers are isolated.

        Low-quality documents tend to cluster, which makes them hard to isolate (the masking effect).
        Outliers therefore only widen the range of split values and do not count towards node size.
        """
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        max_depth = max(rows_per_tree - 1, 1).bit_length()
        shape = num_trees, 1 << max_depth
        split_features = np.zeros(shape, int)
        split_values = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(num_trees):
            stack = [(1, 0, rng.choice(len(sample), rows_per_tree, replace=False))]
            while stack:
                node, depth, indices = stack.pop()
                low = sample[indices].min(axis=0)
                high = sample[indices].max(axis=0)
                num_inliers = is_inlier[indices].sum()
                candidate_features = np.flatnonzero(low < high)
                if (
                    depth == max_depth
                    or num_inliers <= 1
                    or not len(candidate_features)
                ):
                    # Split values below a leaf are infinite, so all rows reach its leftmost descendant.
                    path_lengths[tree, (node << (max_depth - depth)) - shape[1]] = (
                        depth + _mean_path_length(num_inliers)
                    )
                    continue
                feature = candidate_features[rng.integers(len(candidate_features))]
                split_value = min(
                    rng.uniform(low[feature], high[feature]),
                    np.nextafter(high[feature], -np.inf),
                )
                split_features[tree, node], split_values[tree, node] = (
                    feature,
                    split_value,
                )
                right_mask = sample[indices, feature] > split_value
                stack += [
                    (2 * node, depth + 1, indices[~right_mask]),
                    (2 * node + 1, depth + 1, indices[right_mask]),
                ]
        return cls(
            split_features,
            split_values,
            path_lengths,
            _mean_path_length(max(rows_per_tree, 2)),
        )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score in [0, 1]. Inliers score about 0.5 or less; shorter paths score higher."""
        total_path_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        num_leaves = self.cuts.shape[1]
        for split_features, split_values, path_lengths in zip(
            self.measures, self.cuts, self.path_lengths
        ):
            node = np.ones(len(rows), int)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    rows[row_indices, split_features[node]] > split_values[node]
                )
            total_path_length += path_lengths[node - num_leaves]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_length)


def apply_rules(
    docs: DataFrame, labels: DataFrame, rules: RulesConfig = RulesConfig()
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` fields, `base_failed`, `anomaly`, `threshold` and `kept` for every row.

    A document fails the base rules if it is too short (including null or empty) or too repetitive. Otherwise
    it is kept unless its anomaly score exceeds the threshold for any of the `ASPECTS`. Each threshold minimizes
    misclassifications over all labelled documents that pass the preceding rules. Null `quality` labels are
    ignored and multiple labels for one id are averaged. If no document is labelled, only the base rules apply.
    """
    counts = col("counts")
    measures = ratios(col("counts"))
    too_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    measures_df = (
        materialize(docs.select("doc_id", text_statistics("text").alias("counts")))
        .withColumn(
            "base_failed", (counts["n_words"] < rules.min_words) | too_repetitive
        )
        .withColumns(
            {
                aspect: array(*map(measures.get, names))
                for aspect, names in ASPECTS.items()
            }
        )
    )
    passed_df = measures_df.filter(~col("base_failed")).select("doc_id", *ASPECTS)
    train_df = materialize(
        lookup_join(passed_df, aggregate_valid_labels(labels, "quality"), ["doc_id"])
    )
    anomaly_scores = _fit_isolation_forests(train_df, rules).alias("anomaly")

    scored_df = materialize(train_df.select(anomaly_scores, "label"))
    is_inlier = lit(True)
    thresholds = []
    for aspect in ASPECTS:
        by_score = scored_df.filter(is_inlier).groupBy(f"anomaly.{aspect}")
        threshold = find_best_threshold(
            by_score.agg(F.sum("label"), F.sum(1 - col("label"))).collect()
        )
        is_inlier &= col("anomaly")[aspect] <= threshold
        thresholds.append(lit(threshold).alias(aspect))
    result_df = measures_df.select(
        "doc_id",
        "counts.*",
        "base_failed",
        anomaly_scores,
        struct(*thresholds).alias("threshold"),
    )
    return result_df.withColumn("kept", ~col("base_failed") & is_inlier)


def find_best_threshold(label_counts: list[tuple[float, float, float]]) -> float:
    """Return the threshold that minimizes misclassifications, given (anomaly score, positives, negatives) rows.

    The threshold lies midway between adjacent scores. Ties go to the highest threshold, and 1 keeps every document.
    """
    label_counts = sorted(label_counts)
    scores = [0.0, *(score for score, _, _ in label_counts)]
    gains = accumulate(
        (positives - negatives for _, positives, negatives in label_counts), initial=0
    )
    _, best_index = max(zip(gains, range(len(scores))))
    return (
        1.0
        if best_index == len(label_counts)
        else (scores[best_index] + scores[best_index + 1]) / 2
    )


def _mean_path_length(num_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `num_rows` rows."""
    return 2 * sum(1 / size for size in range(2, num_rows + 1))


def _fit_isolation_forests(train_df: DataFrame, rules: RulesConfig) -> Column:
    """Fit one forest per aspect on a deterministic, hash-ordered sample and return a struct of anomaly scores."""
    hash_ordered_df = train_df.orderBy(xxhash64(lit(rules.seed), "doc_id"), *ASPECTS)
    sample = hash_ordered_df.limit(rules.sample_rows).collect()

    def build_score_column(aspect: str) -> Column:
        features = np.array([row[aspect] for row in sample])
        is_inlier = np.array([row.label >= 0.5 for row in sample])
        forest = IsolationForest.grow(
            features, is_inlier, rules.trees, rules.tree_rows, rules.seed
        )

        def score_batch(measures: pa.Array) -> pa.Array:
            return pa.array(forest.anomaly(as_matrix(measures)).round(_DECIMALS))

        return arrow_udf(score_batch, "double")(aspect)

    return struct(
        *(
            (build_score_column(aspect) if sample else lit(0.0)).alias(aspect)
            for aspect in ASPECTS
        )
    )
