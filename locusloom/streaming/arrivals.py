"""Read a folder of incoming Parquet files as a stream and run streaming jobs on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query with a ``trigger_interval`` such as "5 minutes", or with ``availableNow`` by default.

    The checkpoint path must be on shared storage and stay the same across restarts.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all files that have arrived since the last run, then return."""
    start(writer, checkpoint_path).awaitTermination()
