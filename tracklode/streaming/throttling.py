"""Monitor the request log for rate limiting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tracklode.analytics.calls import build_call_metrics, is_throttled
from tracklode.functions.dates import (
    EPOCH,
    MICROSECOND,
    epoch_micros,
    floor_time,
    time_literal,
)
from tracklode.sources.schemas import TableSpec
from tracklode.sources.store import Store
from tracklode.streaming.folding import fold_into

RATE_WINDOWS = TableSpec(
    "api_rate_windows",
    "endpoint string, window_start timestamp_ntz, calls bigint, throttled bigint, max_response_ms int, alert boolean",
    split_by="day",
    bookkeeping="day date",
)

THROTTLE_EPISODES = TableSpec(
    "throttle_episodes",
    "endpoint string, started_at timestamp_ntz, ended_at timestamp_ntz, throttled_calls bigint",
    split_by="day",
    bookkeeping="day date",
)

# A window raises an alert when at least one in N calls is throttled.
THROTTLE_ALERT_ONE_IN_N = 20

# Maximum gap between consecutive throttled calls in the same episode.
MAX_EPISODE_GAP = timedelta(seconds=10)


def compute_live_call_stats(
    calls: DataFrame, watermark_delay: str = "10 minutes"
) -> DataFrame:
    """Return a stream of per-minute call metrics for dashboards, kept in Spark's state store for low latency.

    The watermark bounds that state by dropping calls more than `watermark_delay` behind the latest
    event time. The tables maintained by the other jobs in this module have higher latency, but count every call.
    """
    # Watermarks do not support timestamp_ntz, so convert the UTC time to a timestamp and back.
    return (
        calls.withColumn("instant", timestamp_micros(epoch_micros(col("called_at"))))
        .withWatermark("instant", watermark_delay)
        .groupBy("endpoint", window("instant", "1 minute").alias("minute_start"))
        .agg(*build_call_metrics())
        .withColumn(
            "minute_start",
            time_literal(EPOCH) + lit(MICROSECOND) * unix_micros("minute_start.start"),
        )
    )


def start_rate_limit_stream(
    calls: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that flags heavy throttling per endpoint over five-minute windows sliding every minute."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        windows = batch.groupBy(
            "endpoint", window("called_at", "5 minutes", "1 minute")
        ).agg(
            count("*").alias("calls"),
            count_if(is_throttled()).alias("throttled"),
            F.max("response_time_ms").alias("max_response_ms"),
        )
        window_start = col("window.start")
        return windows.withColumns(
            {"window_start": window_start, "day": to_date(window_start)}
        ).drop("window")

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        windows = partial_aggregates.groupBy("endpoint", "window_start", "day").agg(
            F.sum("calls").alias("calls"),
            F.sum("throttled").alias("throttled"),
            F.max("max_response_ms").alias("max_response_ms"),
        )
        return windows.withColumn(
            "alert", col("throttled") * THROTTLE_ALERT_ONE_IN_N >= col("calls")
        )

    return fold_into(
        store.table(RATE_WINDOWS),
        calls,
        aggregate_batch,
        merge_aggregates,
        trigger_interval,
    )


def _merge_spans_within_gap(spans: DataFrame, partition_key: Column) -> DataFrame:
    """Merge spans at most `MAX_EPISODE_GAP` apart, per endpoint and `partition_key`."""
    window_spec = Window.partitionBy("endpoint", "block").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("block", partition_key)
        .withColumn("opens", col("started_at") > max_previous_end + MAX_EPISODE_GAP)
        .withColumn("episode", count_if("opens").over(window_spec))
        .groupBy("endpoint", "block", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("throttled_calls").alias("throttled_calls"),
        )
    )


def _get_candidate_join_days() -> Column:
    """Return the dates on which a call could fall within `MAX_EPISODE_GAP` of a span."""
    return sequence(
        to_date(col("started_at") - MAX_EPISODE_GAP),
        to_date(col("ended_at") + MAX_EPISODE_GAP),
    )


def merge_episodes(spans: DataFrame) -> DataFrame:
    """Merge each endpoint's spans of throttled calls into episodes, with the start date as the `day` partition.

    Spans are split at midnight and merged within each day. Only those near a day boundary (at most two
    per day) are then merged across days, which avoids sorting all of a busy endpoint's spans in one task.
    """
    start_date = to_date("started_at")
    midnight = col("day").cast("timestamp_ntz")
    split_spans = spans.withColumn(
        "day", explode(sequence(start_date, to_date("ended_at")))
    ).withColumns(
        {
            "started_at": greatest("started_at", midnight),
            "throttled_calls": when(
                col("day") == start_date, col("throttled_calls")
            ).otherwise(0),
        }
    )
    daily_episodes = _merge_spans_within_gap(split_spans, col("day"))
    episodes = _merge_spans_within_gap(
        daily_episodes, when(size(_get_candidate_join_days()) == 1, start_date)
    )
    return episodes.withColumn("day", start_date).select(
        *THROTTLE_EPISODES.stored_types
    )


def start_throttle_episode_stream(
    calls: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains throttling episodes per endpoint. Late calls may extend or merge episodes."""
    table = store.table(THROTTLE_EPISODES)

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Calls in the same `MAX_EPISODE_GAP` time bucket always share an episode, so a day has at most 8,640 spans.
        return (
            batch.filter(is_throttled())
            .groupBy(
                "endpoint", floor_time(col("called_at"), MAX_EPISODE_GAP).alias("cell")
            )
            .agg(
                F.min("called_at").alias("started_at"),
                F.max("called_at").alias("ended_at"),
                count("*").alias("throttled_calls"),
            )
            .withColumn("day", to_date("started_at"))
            .drop("cell")
        )

    def get_affected_partitions(spans: DataFrame) -> set[str]:
        candidate_days = (
            table.stored()
            .select("day", explode(_get_candidate_join_days()).alias("reached"))
            .distinct()
        )
        matched_days = candidate_days.join(
            spans.select(col("day").alias("reached")).distinct(), "reached"
        )
        return table.slices_of(spans.select("day").union(matched_days.select("day")))

    return fold_into(
        table,
        calls,
        aggregate_batch,
        merge_episodes,
        trigger_interval,
        get_affected_partitions,
    )
