"""Test helpers for fault injection and Spark configuration overrides."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tracklode.sources.files import Location


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table_name: str):
    """Abort each write to the table after its data files are written but before they are committed."""
    original_publish = Location.publish_text

    def failing_publish(location: Location, text: str) -> None:
        if f"/{table_name}/versions/" in str(location):
            raise Stopped
        original_publish(location, text)

    with patch.object(Location, "publish_text", failing_publish):
        yield


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def force_partitions(spark, num_partitions: int):
    """Set the shuffle partition count and disable AQE coalescing so small inputs are distributed like large ones."""
    return configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans
