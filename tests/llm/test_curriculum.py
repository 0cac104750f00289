import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import run_query, rows
from tests.faults import force_partitions
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tracklode.llm import curriculum, jobs

SCHEDULE_SCHEMA = pa.schema({"source": pa.string(), "schedule": pa.list_(pa.float64())})


def reference_targets(source_sizes: Counter) -> dict:
    """Compute targets from round-robin weights 5, 2, 1, capping each at 3x its source size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while True:
        remaining_budget, remaining_weight = sum(source_sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: Fraction(remaining_budget * weight, remaining_weight)
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_follows_targets(plan: list, docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        source_sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        assert all(0 <= position <= 1 for position in row.positions)
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_source_mix_job_meets_targets(spark, typical):
    docs = run_query(typical, "SELECT doc_id, text, source FROM documents")
    assert_follows_targets(jobs.source_mix(spark, typical).collect(), docs)


def test_plan_is_independent_of_partitioning_with_edge_cases_and_capped_sources(spark):
    rng = random.Random(0)
    docs = make_edge_case_documents() + [
        (n, "w " * rng.randrange(300), rng.choice("ddddefff")) for n in range(100, 400)
    ]
    docs.append((400, None, "nothing but empty texts"))
    plans = []
    for num_partitions in (1, 7):
        with force_partitions(spark, num_partitions):
            docs_df = create_documents_df(spark, docs).repartition(num_partitions)
            plans.append(
                curriculum.plan_mix(
                    docs_df,
                    curriculum.assign_schedules_round_robin(docs_df, jobs.SCHEDULES),
                )
            )
    assert rows(plans[0]) == rows(plans[1])
    assert_follows_targets(plans[0].collect(), docs)


@pytest.mark.parametrize(
    "schedule", [[1.0, 1.0], [0.0, 4.0], [3.0, 0.0], [2.0, 0.0, 0.0, 5.0, 1.0]], ids=str
)
def test_schedule_inverse_cdf_matches_numerical_integration(spark, schedule):
    probability = col("id") / 20
    actual = (
        spark.range(21)
        .select(
            probability, curriculum.schedule_inverse_cdf(lit(schedule), probability)
        )
        .collect()
    )
    positions = np.linspace(0, 1, 100_001)
    weights = np.interp(positions, np.linspace(0, 1, len(schedule)), schedule)
    for probability, position in actual:
        assert weights[positions <= position].sum() / weights.sum() == pytest.approx(
            probability, abs=1e-3
        )


def test_source_proportions_follow_decreasing_and_increasing_schedules(
    spark, many_partitions
):
    sources = ["early"] * 200 + ["late"] * 700 + ["unscheduled"] * 100
    docs = [
        (doc_id, "five words in each text", source)
        for doc_id, source in enumerate(sources)
    ]
    schedules_df = table(
        spark, SCHEDULE_SCHEMA, [("early", [1, 0]), ("late", [0, 1]), ("absent", [9])]
    )
    mixed_rows = curriculum.mix_documents(
        create_documents_df(spark, docs), schedules_df
    ).collect()
    assert set(map(tuple, mixed_rows)) <= set(with_conflicting_columns(docs))
    assert Counter(row.source for row in mixed_rows) == {"early": 500, "late": 500}
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source == "early").values()
    ) == {2, 3}
    for decile in range(10):
        assert sum(
            row.source == "late" for row in mixed_rows[100 * decile :][:100]
        ) == pytest.approx(10 * decile + 5, abs=1)


def test_constant_schedule_samples_each_duplicate_and_null_id_row_once(spark):
    docs = [(doc_id, text, None) for doc_id, text, _ in make_edge_case_documents()]
    mixed_df = curriculum.mix_documents(
        create_documents_df(spark, docs), table(spark, SCHEDULE_SCHEMA, [(None, [1])])
    )
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        with_conflicting_columns(docs[3:])
    )


@pytest.mark.parametrize("schedules", [[[1], [2]], [[1, -1]], [[]], [[None]]], ids=str)
def test_plan_mix_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="schedule"):
        curriculum.plan_mix(
            create_documents_df(spark, []),
            table(spark, SCHEDULE_SCHEMA, [("a", schedule) for schedule in schedules]),
        )


def test_plan_mix_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        rows(
            curriculum.plan_mix(
                empty_df,
                curriculum.assign_schedules_round_robin(empty_df, jobs.SCHEDULES),
            )
        )
        == []
    )


def test_source_mix_job_interleaves_copies_with_contiguous_offsets(
    spark, many_partitions, tmp_path
):
    docs = make_edge_case_documents() + [
        (n, "w " * (n % 40), "dddef"[n % 5]) for n in range(100, 300)
    ]
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    plan = jobs.source_mix(spark, tmp_path).collect()
    assert_follows_targets(plan, docs)
    copies = [
        (*placement, row.size)
        for row in plan
        for placement in zip(row.starts, row.positions, strict=True)
    ]
    starts, positions, sizes = map(list, zip(*sorted(copies)))
    assert positions == sorted(positions)
    assert starts == [0, *np.cumsum(sizes[:-1])]
