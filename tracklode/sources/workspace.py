"""Working folders and intermediate results on the cluster's shared storage."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tracklode.sources.files import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklode-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the shared folder, without creating it."""
    return shared_folder(spark) / f"tracklode-{label}-{uuid4().hex}"


def application_folder(spark: SparkSession, label: str) -> Location:
    """Create a folder that is deleted when the application exits."""
    folder = new_folder(spark, label)
    fs, path = folder.resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path, cleaned up by the enclosing `scratch_scope` or, without one, on application exit."""
    return (_scope.get() or application_folder(spark, "scratch")) / uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    folder = new_folder(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = folder.resolve()
        fs.delete(path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder.

    The result survives executor loss. Parquet also enables downstream column pruning and gives
    Spark accurate size statistics for join planning. The result is bound to `spark`, if provided.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(rows, spark, scratch_folder(spark))


class LoopState:
    """The materialized `rows` of a loop. Only the latest iteration is retained, to bound storage use."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._folder = scratch_folder(self._spark)
        self.rows = _write_and_read(rows, self._spark, self._folder)

    def advance(self, rows: DataFrame) -> None:
        fs, previous_path = self._folder.resolve()
        self._folder = scratch_folder(self._spark)
        self.rows = _write_and_read(rows, self._spark, self._folder)
        fs.delete(previous_path, True)


def _write_and_read(
    rows: DataFrame, spark: SparkSession, folder: Location
) -> DataFrame:
    rows.write.parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))
