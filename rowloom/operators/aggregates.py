"""Aggregations and observed metrics defined by SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

_SKETCH_MERGE_TASKS = 512


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(agg_exprs)`` with both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def partial_sketches(
    df: DataFrame, keys: Sequence[str], *sketch_exprs: str
) -> DataFrame:
    """Like :func:`aggregate`, but return a bounded number of partial sketches per group to merge.

    In a single-stage aggregation, one task would merge a group's sketches from every input split.
    """
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {_SKETCH_MERGE_TASKS} AS _lane"
    )
    return aggregate(salted_df, [*keys, "_lane"], *sketch_exprs).drop("_lane")


class MetricsObserver:
    """Collects aggregate metrics during the first action on ``rows``, without an extra scan."""

    def __init__(self, df: DataFrame, *agg_exprs: str):
        self._observation = Observation()
        self.rows = df.observe(self._observation, *map(F.expr, agg_exprs))

    def read(self) -> dict:
        """Return the metrics by name, once the action has run.

        This fails if Spark skips evaluating the rows, for example in a join to an empty table.
        Observe a DataFrame just before a write rather than before a join.
        """
        return self._observation.get
