"""Read incoming Parquet files as a stream and run a job on each micro-batch."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratelake.plans.lake import Lake
from ratelake.schemas import RAW_QUOTES
from ratelake.sources import files

MAX_BYTES_PER_TRIGGER = 256 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream existing and new Parquet files from `path`, which may also be a single file."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, _, filename = path.rpartition("/")
        path = f"{directory or '.'}/{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path).select(schema.names)


class StreamJob(ABC):
    """Base class for streaming jobs that update lake tables and checkpoint to the lake."""

    name: str
    input_schema = RAW_QUOTES
    output_mode = "append"
    # Whether `apply` scans the micro-batch often enough to justify persisting it.
    rereads_increment = False

    def __init__(self, lake: Lake):
        self.lake = lake

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream. Only these operations are pushed down to the file scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint.

        With an `interval` such as "1 minute" the query runs until it is stopped. Without one it
        processes all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.queryName(f"{self.lake.prefix}{self.name}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.lake.path("checkpoints", self.name))
            .foreachBatch(lambda batch_df, _: self._apply_once_read(batch_df))
            .trigger(**trigger)
            .start()
        )

    def _apply_once_read(self, batch_df: DataFrame) -> None:
        if not self.rereads_increment:
            self.apply(batch_df)
            return
        try:
            self.apply(batch_df.persist())
        finally:
            batch_df.unpersist()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
