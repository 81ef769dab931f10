"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratelake.sources.files import ScratchFolder

# Results do not depend on these settings, but AQE is needed to split a large day partition across
# write tasks. File open cost dominates for small partitions, so many of them need many tasks too.
# Arrow batches are capped because an executor holds several off-heap copies of each one.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{4 << 20}b",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def session_builder(app_name: str = "ratelake") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block.

    If another thread has already applied the same override, that thread must revert it.
    """
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by `spark.checkpoint.dir`, that every executor can read and write.

    A local session without one gets a temporary folder. A cluster does not, because its
    executors would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratelake-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders and lakes this thread created in the `with` block.

    DataFrames may read lazily from these folders, so consume results inside the block.
    Folders created outside a scope are not cleaned up automatically.
    """
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        cleanup_stack.callback(_scope.reset, token)
        yield


def on_scope_exit(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the innermost `scratch_scope` exits, if one is active."""
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(callback)


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a new, uniquely named scratch folder under the shared folder."""
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/ratelake")
    on_scope_exit(folder.remove)
    return folder


def materialize(df: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Write `df` to a scratch folder and return a DataFrame that reads it back.

    The copy survives executor loss and gives Spark accurate size statistics for query planning.
    """
    folder = folder or create_scratch_folder(df.sparkSession)
    return folder.keep(df)
