"""Exact medians with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    percentile,
    shiftleft,
    shiftright,
)

from tracklode.operators.joins import lookup_join

_BAND_BITS = 16


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of a 32-bit integer column per key, ignoring null keys and values.

    Spark's `median` holds all distinct values of a group in one task. Here, a first pass over the
    upper 16 bits finds the bands containing the two middle values. Clamping all values to those bands
    preserves the median, so neither pass sees more than 2^17 distinct values per key.
    """
    values = df.filter(col(value_column).isNotNull()).select(*keys, value_column)
    median_bands = (
        values.withColumn("_band", shiftright(value_column, _BAND_BITS))
        .groupBy(*keys)
        .agg(
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _band)")
            .cast("long")
            .alias("_low"),
            expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _band DESC)")
            .cast("long")
            .alias("_high"),
        )
    )
    lower_bound = shiftleft("_low", _BAND_BITS)
    upper_bound = shiftleft(col("_high") + 1, _BAND_BITS)
    clamped = least(greatest(col(value_column), lower_bound), upper_bound)
    value_counts = (
        lookup_join(values, median_bands, keys)
        .groupBy(*keys, clamped.alias(value_column))
        .agg(count("*").alias("_rows"))
    )
    return value_counts.groupBy(*keys).agg(
        percentile(value_column, 0.5, col("_rows")).alias(output_column)
    )
