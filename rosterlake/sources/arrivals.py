"""Structured Streaming reader for incoming files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# A backlog is processed in micro-batches of this size, each committed separately.
MAX_BATCH_BYTES = 64 * 1024**3

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_file_stream_reader(
    spark: SparkSession,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataStreamReader:
    """Create a stream reader that processes each new file once. `max_batch_bytes=None` removes the batch limit.

    The file age limit is disabled because Spark otherwise skips files a week older than the newest one,
    which can exclude moved or restored files. Spark also runs one listing task per file in a batch, and each
    task result sent to the driver is much larger than the file's metadata. Listing is therefore limited to
    one task per core for the session, unless `LISTING_PARALLELISM_CONF` is already set.
    """
    # Leave this set, because a file stream reads it from the session on every micro-batch.
    if spark.conf.get(LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    reader = spark.readStream.schema(schema).option("maxFileAge", f"{2**63 - 1}ms")
    return (
        reader
        if max_batch_bytes is None
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )
