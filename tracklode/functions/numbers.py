"""Numeric expressions. Ratios and means return null instead of raising on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return try_divide(numerator * 100.0, denominator)


def weighted_count(condition: Column, weight_col: str) -> Column:
    """Count the group's rows that match `condition`, weighted by `weight_col`."""
    return coalesce(F.sum(when(condition, col(weight_col))), lit(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the mean of the group's non-null values, weighted by `weight_col`."""
    weighted_sum = F.sum(col(value_col).cast("double") * col(weight_col))
    return try_divide(
        weighted_sum, weighted_count(col(value_col).isNotNull(), weight_col)
    )


def nonzero_stddev(value_col: str) -> Column:
    """Return the group's population standard deviation, or null if all values are equal."""
    return when(F.min(value_col) < F.max(value_col), stddev_pop(value_col))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Return a deterministic bucket from 0 to `num_buckets` - 1, so salting is stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets))
