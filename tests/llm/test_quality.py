import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, run_query, rows
from tests.llm.corpus import (
    LABEL_SCHEMA,
    create_documents_df,
    make_labelled_documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tracklode.llm import jobs, quality_classifier, quality_rules

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((40, 3))
    features = quality_classifier.FourierFeatures.draw(
        np.zeros(3), np.full(3, 2.0), 20_000, seed=0
    )(points)[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1]), min_size=1, max_size=4),
        min_size=1,
        max_size=8,
    )
)
def test_isotonic_curve_matches_max_min_formula(groups):
    def mean(first: int, last: int) -> float:
        return np.mean(sum(groups[first : last + 1], []))

    indices = range(len(groups))
    curve = quality_classifier.fit_isotonic_curve(
        [(x, sum(group), len(group)) for x, group in enumerate(groups)]
    )
    expected = [
        max(
            min(mean(first, last) for last in indices[x:]) for first in indices[: x + 1]
        )
        for x in indices
    ]
    assert np.allclose(np.interp(indices, *curve), expected)


def test_distributed_normal_equations_match_numpy(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((500, 3))
    labels = rng.random(500)
    feature_map = quality_classifier.FourierFeatures.draw(
        np.zeros(3), np.ones(3), 16, seed=0
    )
    examples_df = spark.createDataFrame(
        pa.table({"measures": points.tolist(), "label": labels})
    ).repartition(5)
    gram, moment = quality_classifier.normal_equations(examples_df, feature_map)
    assert np.allclose(
        gram, feature_map(points).T @ feature_map(points)
    ) and np.allclose(moment, feature_map(points).T @ labels)


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, typical):
    labels = dict(run_query(typical, "SELECT doc_id, quality FROM labels"))
    scores = jobs.quality_scores(spark, typical).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.02
    )
    assert jobs.read_training_labels(spark, typical).count() == len(labels) - len(
        held_out_rows
    )


def test_edge_case_scores_depend_only_on_text(spark):
    examples, labels_df = make_labelled_documents(spark, 200)
    edge_case_labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (4, None), (5, 7), (9, 1), (9, 1), (9, 0), (123_456, 0)],
    )
    scores_df = quality_classifier.score_quality(
        create_documents_df(spark, make_edge_case_documents() + examples),
        labels_df.union(edge_case_labels_df),
    )
    scores = rows(scores_df)
    assert len(scores) == len(make_edge_case_documents()) + 200 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert {score for doc_id, score in scores if doc_id == 9} & {
        score for doc_id, score in scores if doc_id is None
    }


def test_filter_preserves_high_quality_rows_and_drops_unlabelled_low_quality_rows(
    spark,
):
    examples, labels_df = make_labelled_documents(spark, 400)
    docs = (
        examples
        + examples[:10]
        + [(None, examples[1][1], None), (None, examples[0][1], None), (1, None, "s")]
    )
    filtered_rows = rows(
        quality_classifier.filter_by_quality(
            create_documents_df(spark, docs), labels_df
        )
    )
    high_quality_rows = with_conflicting_columns(
        [row for row in docs[:-3] if row[0] % 5] + [docs[-3]]
    )
    assert not Counter(filtered_rows) - Counter(high_quality_rows) and len(
        filtered_rows
    ) > 0.98 * len(high_quality_rows)


def test_classifier_without_labels_rejects_only_blank_texts(spark):
    scores_df = quality_classifier.score_quality(
        create_documents_df(spark, make_edge_case_documents()),
        table(spark, LABEL_SCHEMA, []),
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, float(doc_id not in (1, 2, 3)))
            for doc_id, _, _ in make_edge_case_documents()
        ],
    )


def test_rule_statistics_and_thresholds_on_edge_cases(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words[:25] + distinct_words[:75],
        distinct_words[:26] + distinct_words[:74],
        ["a"] * 4,
    ]
    docs = make_edge_case_documents() + [
        (100 + i, " ".join(words), "a") for i, words in enumerate(boundary_cases)
    ]
    verdicts_df = quality_rules.apply_rules(
        create_documents_df(spark, docs), table(spark, LABEL_SCHEMA, [])
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text, _ in docs]
    assert [row[-1] for row in expected[-5:]] == [True, False, False, True, True]
    assert_rows_equal(
        verdicts_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_rule_verdicts_job_matches_reference(spark, typical):
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in run_query(typical, "SELECT doc_id, text FROM documents")
    ]
    verdicts_df = jobs.rule_verdicts(spark, typical)
    assert_rows_equal(verdicts_df.select(*BASE_COLUMNS), expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_isolation_forest_generalizes_to_unlabelled_documents(spark):
    examples, labels_df = make_labelled_documents(spark, 1000)
    unlabelled_rows = (
        quality_rules.apply_rules(create_documents_df(spark, examples), labels_df)
        .filter("doc_id % 2 = 0")
        .collect()
    )
    assert np.mean([row.kept == (row.doc_id % 5 > 0) for row in unlabelled_rows]) > 0.98


def test_isolation_forest_scores_clustered_outliers_above_all_inliers():
    rng = np.random.default_rng(0)
    sample = np.vstack(
        [rng.standard_normal((700, 2)), 30 + rng.standard_normal((300, 2))]
    )
    anomaly_scores = quality_rules.IsolationForest.grow(
        sample, np.arange(1000) < 700, 100, 128, seed=0
    ).anomaly(sample)
    assert anomaly_scores[:700].max() < anomaly_scores[700:].min()


@pytest.mark.parametrize("size", [1, 2, 50])
def test_isolation_forest_fit_on_identical_rows_returns_constant_score(size):
    forest = quality_rules.IsolationForest.grow(
        np.ones((size, 2)), np.ones(size, bool), 5, 16, seed=0
    )
    assert len(set(forest.anomaly(np.array([[1.0, 1.0], [9.0, 9.0]])))) == 1


@pytest.mark.parametrize(
    "tallies, threshold",
    [
        ([], 1.0),
        ([(0.4, 5, 0), (0.9, 1, 0)], 1.0),
        ([(0.4, 5, 0), (0.6, 2, 1), (0.8, 1, 3)], 0.7),
        ([(0.4, 5, 0), (0.6, 1, 1), (0.8, 0, 3)], 0.7),
        ([(0.4, 0, 2)], 0.2),
    ],
)
def test_best_threshold_minimizes_errors_and_keeps_documents_on_ties(
    tallies, threshold
):
    assert quality_rules.find_best_threshold(tallies) == pytest.approx(threshold)


@pytest.mark.parametrize(
    "judge", [quality_classifier.score_quality, quality_rules.apply_rules]
)
def test_empty_input_returns_no_rows(spark, judge):
    assert (
        rows(
            judge(create_documents_df(spark, []), table(spark, LABEL_SCHEMA, [(1, 1)]))
        )
        == []
    )
