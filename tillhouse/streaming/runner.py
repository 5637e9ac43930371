"""Read inputs as file streams and run streaming queries until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.sources.storage import exists
from tillhouse.sources.tables import Warehouse


def build_file_stream_reader(
    spark: SparkSession, batch_files: int | None = None
) -> DataStreamReader:
    """Build a stream reader for existing and newly arriving files in a folder.

    By default, one micro-batch processes all pending files, which is cheapest. Setting ``batch_files`` splits
    a backlog into smaller micro-batches, so that a restart replays only the last one.
    """
    # By default, Spark skips new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if batch_files is None
        else reader.option("maxFilesPerTrigger", batch_files)
    )


def read_stream(
    spark: SparkSession, source_dir: str, name: str, batch_files: int | None = None
) -> DataFrame:
    """Read the input ``name`` as a file stream with its declared schema."""
    if not exists(spark, f"{source_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{source_dir} holds no input {name}")
    reader = build_file_stream_reader(spark, batch_files).schema(INPUT_SCHEMAS[name])
    # A plain path must be a folder, so use a glob, which can also match a single file.
    return reader.parquet(f"{source_dir}/{{{name}.parquet}}").select(
        *INPUT_SCHEMAS[name].names
    )


def run_until_caught_up(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    on_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``on_batch`` for each micro-batch of new or updated rows until all available input is processed.

    The checkpoint is stored in the warehouse, alongside the output tables. After a restart, an unfinished
    batch is replayed with the same id and rows, so ``on_batch`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
