"""Helpers that limit the disk and memory usage of corpus pipeline steps."""

from pyspark.sql import DataFrame, SparkSession

from rowloom.session import using_settings
from rowloom.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2**22


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files.

    Later steps recover from the checkpoint, so a job only needs disk space for its largest step.
    """
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB, unless the session already configures a size.

    A task holds several off-heap copies of a batch, which Spark cannot spill. The setting is left
    on the session because DataFrames are evaluated lazily, after the operator has returned.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, str(TEXT_BATCH_BYTES))
