"""Monitoring metrics for the collector's API requests to the music service."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tracklode.functions.dates import floor_time
from tracklode.operators.joins import union_all

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# The collector's intended minimum delay between requests.
MIN_REQUEST_INTERVAL = timedelta(milliseconds=150)

_LOAD_WINDOW_SECONDS = 30
_TOO_MANY_REQUESTS = 429


def is_throttled() -> Column:
    """Return a non-null boolean column indicating whether a call was rate limited."""
    return col("status_code").eqNullSafe(_TOO_MANY_REQUESTS)


def build_call_metrics() -> list[Column]:
    """Build aggregates for call volume, errors, throttling and latency. Calls with no response count as errors."""
    status = col("status_code")
    return [
        count("*").alias("calls"),
        count_if(status.isNull() | (status >= 400)).alias("errors"),
        count_if(is_throttled()).alias("throttled"),
        avg("response_time_ms").alias("avg_response_ms"),
        F.max("response_time_ms").alias("max_response_ms"),
    ]


def compute_call_stats(calls_df: DataFrame) -> DataFrame:
    """Compute the `build_call_metrics` aggregates per endpoint and minute."""
    return calls_df.groupBy(
        "endpoint", floor_time(col("called_at"), MINUTE).alias("minute_start")
    ).agg(*build_call_metrics())


def _build_counter_delta(
    event_time: Column, load_delta: Column | int, close_delta: Column | int
) -> list[Column]:
    """Build the columns of a delta event for the two counters in `compute_request_pacing`."""
    return [
        event_time.alias("at"),
        lit(load_delta).cast("long").alias("load"),
        lit(close_delta).cast("long").alias("close"),
    ]


def compute_request_pacing(calls_df: DataFrame) -> DataFrame:
    """Compute hourly `MIN_REQUEST_INTERVAL` violations and the peak call count in a 30-second sliding window.

    Each call increments two counters: `close` for the minimum interval and `load` for 30 seconds.
    Each one-second bucket starts with the counts carried over from earlier calls, so running totals
    are computed independently per bucket, over distinct timestamps, avoiding a global sort of the log.
    """
    called_at = col("called_at")
    call_events_df = calls_df.select(
        *_build_counter_delta(called_at, 1, 1),
        "call_id",
        is_throttled().alias("throttled")
    )
    expiry_events = array(
        struct(_build_counter_delta(called_at + MIN_REQUEST_INTERVAL, 0, -1)),
        struct(_build_counter_delta(called_at + _LOAD_WINDOW_SECONDS * SECOND, -1, 0)),
    )
    second_start = floor_time(called_at, SECOND)
    offset_seconds = col("later")
    carryover_df = (
        calls_df.groupBy(second_start.alias("second"))
        .agg(
            count("*").alias("calls"),
            count_if(called_at + MIN_REQUEST_INTERVAL >= second_start + SECOND).alias(
                "spilling"
            ),
        )
        .withColumn("later", explode(sequence(lit(1), lit(_LOAD_WINDOW_SECONDS))))
        .select(
            _build_counter_delta(
                col("second") + offset_seconds * SECOND,
                col("calls"),
                when(offset_seconds == 1, col("spilling")),
            )
        )
    )
    running_window = Window.partitionBy(floor_time(col("at"), SECOND)).orderBy("at")
    running_totals_df = (
        union_all(call_events_df, calls_df.select(inline(expiry_events)), carryover_df)
        .groupBy("at")
        .agg(
            F.sum("load").alias("load"),
            F.sum("close").alias("close"),
            count("call_id").alias("calls"),
            count_if("throttled").alias("throttled"),
            min_by("throttled", "call_id").alias("first_throttled"),
        )
        .withColumns(
            {
                "load": F.sum("load").over(running_window),
                "close": F.sum("close").over(running_window),
            }
        )
        .filter(col("calls") > 0)
    )
    # Only the first call at a timestamp can meet the minimum interval, and it does if no earlier call is within it.
    meets_min_interval = col("close") == col("calls")
    return running_totals_df.groupBy(
        floor_time(col("at"), HOUR).alias("hour_start")
    ).agg(
        F.sum("calls").alias("calls"),
        (F.sum("calls") - count_if(meets_min_interval)).alias("too_soon"),
        (
            F.sum("throttled") - count_if(meets_min_interval & col("first_throttled"))
        ).alias("too_soon_throttled"),
        F.max("load").alias("peak_calls_30s"),
    )
