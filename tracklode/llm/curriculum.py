"""Mix data sources using sampling weights that vary over the course of training.

A source's schedule lists its weights at evenly spaced positions from the start of training (0) to the end (1),
with linear interpolation in between. The integral of the weight gives the source's cumulative word quota.
Its documents are shuffled, and each is assigned the position at which the quota reaches its midpoint.
Sorting all sampled copies by position interleaves the sources into a single training stream.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    first,
    forall,
    greatest,
    ifnull,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tracklode.functions.binding import evaluate_once
from tracklode.llm.frames import (
    WORD_PATTERN,
    join_documents_salted,
    with_row_key,
    or_empty,
    with_offset,
)
from tracklode.operators.joins import lookup_join
from tracklode.operators.ranking import number_rows
from tracklode.sources.workspace import materialize

MAX_EPOCHS = 3


class Mix(NamedTuple):
    """A `plan` with one row per document and a `stream` with one row per copy, joinable on `key` and `offset`.

    Each copy has the full document as `row`, its `position`, and its `start` (the number of preceding words in the stream).
    """

    plan: DataFrame
    stream: DataFrame


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", start=0
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source", schedule_array[col("place") % len(schedules)].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `taken` and `positions` for each input row.

    Sizes are in words. The budget is `budget_share` times the total size, allocated by the mean weights in
    `schedules`, a table of `source` and `schedule`. Each source's `target` is capped at `max_epochs` times its
    size; the excess is redistributed to the other sources by weight, or left unused once all are capped.
    Documents are sampled whole, so a source's `taken` total differs from its target by at most half of its
    largest document. `positions` holds the training position, from 0 to 1, of each sampled copy.

    Null is treated as a regular source. Sources without a schedule and texts without words are never
    sampled. Duplicate rows count as separate documents. The plan depends on the rows and the seed, not
    on partitioning. Raises ValueError if a source has multiple schedules or an invalid one.
    """
    plan = _build_plan(
        docs.select("doc_id", "text", "source"),
        schedules,
        budget_share,
        max_epochs,
        seed,
    )
    sampled_words = col("size") * F.size("positions")
    return plan.select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by `plan_mix`, with one row per sampled copy and all columns preserved.

    Rows are globally sorted by position, so sorting the output files by name gives the training order.
    """
    return (
        build_mix(docs, schedules, budget_share, max_epochs, seed)
        .stream.orderBy("start")
        .select("row.*")
    )


def build_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Build a plan as in `plan_mix`, order the copies across all sources, and join each to its document."""
    plan = materialize(_build_plan(docs, schedules, budget_share, max_epochs, seed))
    copies = plan.select(
        "key", "offset", "size", explode("positions").alias("position")
    )
    return Mix(
        plan,
        join_documents_salted(
            docs, with_offset(copies, ["position", "key", "offset"], "size", "start")
        ),
    )


def audit_mix(mix: Mix) -> DataFrame:
    """Return the `plan_mix` columns with actual counts from the stream, plus the `starts` of each document's copies."""
    actual = mix.stream.groupBy("key", "offset").agg(
        F.sum(_words("row.text")).alias("taken"),
        *(
            sort_array(collect_list(name)).alias(f"{name}s")
            for name in ("position", "start")
        ),
    )
    planned = mix.plan.select(
        "key", "offset", "key.doc_id", "source", "size", "source_size", "target"
    )
    array_cols = {name: ifnull(name, array()) for name in ("positions", "starts")}
    return (
        lookup_join(planned, actual, ["key", "offset"], "left")
        .withColumns(array_cols)
        .fillna(0, "taken")
        .drop("key", "offset")
    )


def schedule_inverse_cdf(schedule: Column, quantile: Column) -> Column:
    """Return the training position at which the schedule's normalized integral reaches `quantile` (0 to 1)."""

    def invert_cdf(areas: Column) -> Column:
        num_segments = F.size(areas) - 1
        target_area = quantile * areas[num_segments]

        def solve_segment(segment: Column) -> Column:
            # The integral of a linear segment is quadratic in time. This form of the root also handles a zero slope.
            weight = schedule[segment]
            slope = schedule[segment + 1] - schedule[segment]
            remaining_area = target_area - areas[segment]
            final_weight = sqrt(
                greatest(weight * weight + 2 * slope * remaining_area, lit(0.0))
            )
            return (
                segment
                + coalesce(
                    try_divide(2 * remaining_area, weight + final_weight), lit(0.0)
                )
            ) / num_segments

        return evaluate_once(
            F.size(
                F.filter(
                    F.slice(areas, 2, num_segments - 1), lambda area: area < target_area
                )
            ),
            solve_segment,
        )

    return evaluate_once(_cumulative_integral(schedule), invert_cdf)


def _cumulative_integral(schedule: Column) -> Column:
    """Return the cumulative trapezoidal integral at each point of a schedule, assuming unit spacing."""

    def append_area(areas: Column, weight: Column) -> Column:
        return array_append(
            areas,
            element_at(areas, -1) + (element_at(schedule, F.size(areas)) + weight) / 2,
        )

    return aggregate(
        F.slice(schedule, 2, F.size(schedule)), array(lit(0.0)), append_area
    )


def _words(text_col: str) -> Column:
    return regexp_count(or_empty(text_col), lit(WORD_PATTERN)).cast("bigint")


def _build_plan(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    doc_sizes = materialize(
        with_row_key(docs).select("key", "row.source", _words("row.text").alias("size"))
    )
    # Use one global ordering with even range partitions, so a large source is spread across many tasks.
    doc_offsets = with_offset(
        doc_sizes,
        ["source", xxhash64(lit(seed), "key.doc_id"), "key"],
        "size",
        "offset",
    )
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    scheduled = lookup_join(
        sources, _validate_schedules(schedules), ["source"], "left", null_safe=True
    ).fillna({"weight": 0.0})
    targets = _with_targets(materialize(scheduled), budget_share, max_epochs)

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    midpoint = col("offset") - col("source_offset") + size / 2
    epoch_offsets = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * source_size + midpoint,
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (size > 0) & (offset < target)
    )
    positions = transform(
        sampled_offsets,
        lambda offset: schedule_inverse_cdf(col("schedule"), offset / target),
    )
    return lookup_join(doc_offsets, targets, ["source"], null_safe=True).withColumn(
        "positions", positions
    )


def _validate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate schedules and return each `source`, its `schedule` padded to at least two weights, and its mean `weight`."""
    schedule = col("schedule")
    by_source = schedules.groupBy("source").agg(
        first(schedule.cast("array<double>")), count("*")
    )
    by_source = materialize(by_source.toDF("source", "schedule", "count"))
    has_valid_weights = forall(
        schedule, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    if not by_source.filter(
        ~(has_valid_weights & (F.size(schedule) > 0) & (col("count") == 1)).eqNullSafe(
            True
        )
    ).isEmpty():
        raise ValueError(
            "Each source needs one schedule of finite weights, none of them negative"
        )
    padded_schedule = when(F.size(schedule) == 1, concat(schedule, schedule)).otherwise(
        schedule
    )
    mean_weight = element_at(_cumulative_integral(schedule), -1) / (
        F.size(schedule) - 1
    )
    return by_source.select("source", padded_schedule.alias("schedule")).withColumn(
        "weight", mean_weight
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: increase the words per unit of weight until uncapped sources exhaust the budget."""
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (words_per_weight * weight >= cap)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = next_words_per_weight
