"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

They outlive any executor. Each application works in a subfolder of its own, which is removed when
the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowloom.session import is_local
from rowloom.sources.folders import Folder

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to the system temp folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    cache_key = (spark.conf.get("spark.app.id"), root)
    if cache_key not in _application_folders:
        folder = Folder(spark, root).temporary("rowloom")
        folder.remove_on_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch storage that does not exist yet."""
    return f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that long-running jobs do not leak storage."""
    folder = Folder(spark, _get_application_folder(spark)).temporary("scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates its lineage and gives the optimizer accurate size statistics, so the result is
    broadcast only if it is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
