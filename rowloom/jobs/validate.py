"""Load rows into a declared schema and quarantine those that fail validation."""

import logging

from pyspark.sql import DataFrame

from rowloom.functions.schemas import Schema
from rowloom.operators.aggregates import MetricsObserver
from rowloom.operators.conform import validate_rows
from rowloom.sources.targets import Target, changing_together

log = logging.getLogger(__name__)


def load_validated(
    df: DataFrame,
    schema: Schema,
    target: Target,
    quarantine: Target,
    *,
    strict: bool = False
) -> int:
    """Overwrite ``target`` with the valid rows and ``quarantine`` with the invalid rows.

    Returns the number of invalid rows. Quarantined rows keep their original values and gain
    ``reasons`` and ``missing_columns``. With ``strict``, any invalid row fails the job. The two
    tables are updated atomically: either both change or neither does.
    """
    validated_df = validate_rows(df, schema)
    invalid_df = validated_df.filter("reasons IS NOT NULL").select(
        "given.*", "reasons", "missing_columns"
    )
    with changing_together(target, quarantine):
        if strict:
            target.write(df, schema)
            invalid_count = 0
        else:
            observer = MetricsObserver(validated_df, "count(reasons) AS faulty")
            target.write(observer.rows.filter("reasons IS NULL"), schema)
            invalid_count = observer.read()["faulty"]
        # Avoid a second scan of the input when all rows are valid.
        quarantine.write(invalid_df if invalid_count else invalid_df.limit(0))
    if invalid_count:
        log.warning(
            "%d rows break the schema of %s; see %s",
            invalid_count,
            target.path,
            quarantine.path,
        )
    return invalid_count
