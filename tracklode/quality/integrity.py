"""Primary key and referential integrity checks, since Parquet enforces neither."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    ifnull,
    lit,
    when,
)

from tracklode.functions.dates import epoch_micros
from tracklode.functions.numbers import weighted_count
from tracklode.sources.schemas import TableSpec


class KeyViolationError(ValueError):
    """Raised when rows have a null or duplicate primary key."""


def _as_text(col_name: str, data_type: str) -> Column:
    value = (
        epoch_micros(col(col_name)) if data_type == "timestamp_ntz" else col(col_name)
    )
    return ifnull(value.cast("string"), lit("<null>"))


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key values that contain a null or are duplicated.

    `key_value` concatenates the key columns with '|', formatting timestamps as epoch microseconds.
    """
    types = dict(df.dtypes)
    has_null = array_contains(array(*(col(name).isNull() for name in key_cols)), True)
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .select(
            concat_ws("|", *(_as_text(name, types[name]) for name in key_cols)).alias(
                "key_value"
            ),
            when(has_null, "null_key").otherwise("duplicate").alias("violation"),
            "row_count",
        )
    )


def validate_primary_key(df: DataFrame, spec: TableSpec) -> None:
    """Raise `KeyViolationError` if any primary key is null or duplicated."""
    if violations := key_violations(df, spec.key).take(3):
        details = ", ".join(f"{row.key_value} ({row.violation})" for row in violations)
        raise KeyViolationError(
            f"Rows for {spec.name} break its key {spec.key}: {details}"
        )


def orphan_counts(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row of counts: child rows with a non-null foreign key, orphan rows and distinct orphan keys."""
    key_cols = list(key_cols)
    child_counts = (
        child_df.dropna(subset=key_cols).groupBy(key_cols).agg(count("*").alias("rows"))
    )
    parent_keys = parent_df.select(key_cols).distinct().withColumn("known", lit(True))
    is_orphan = col("known").isNull()
    return child_counts.join(parent_keys, key_cols, "left").agg(
        ifnull(F.sum("rows"), lit(0)).alias("checked_rows"),
        weighted_count(is_orphan, "rows").alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
