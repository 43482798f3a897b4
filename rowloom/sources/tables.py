"""Readers for input tables. Table ``t`` is stored as a file or folder named ``t.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rowloom.functions.schemas import Schema

# Limit each micro-batch to this much input per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 2**30
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def read_table(
    spark: SparkSession, folder: str, table: str, schema: Schema
) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def stream_table(
    spark: SparkSession, folder: str, table: str, schema: Schema
) -> DataFrame:
    """Read a table's existing and newly arriving files as a streaming DataFrame."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default Spark skips files modified more than a week before the latest file.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(schema).options(**options)
    # The streaming file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def get_parse_parallelism(df: DataFrame) -> int | None:
    """Return a partition count for a table too small for Spark to split, otherwise ``None``.

    Spark's minimum split size is 4 MB, which for compressed JSON takes seconds to parse while the
    other cores sit idle. Tables with enough splits for half of the cores need no repartitioning.
    """
    size = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_tasks = min(
        size // _MIN_BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return num_tasks if num_tasks > 2 * (size // _MIN_SPLIT_BYTES + 1) else None
