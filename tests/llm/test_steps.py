import pyarrow as pa

from rowloom.llm.steps import (
    BATCH_SIZE_SETTING,
    TEXT_BATCH_BYTES,
    limit_arrow_batch_size,
)


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    docs_df = session.range(0, 200, 1, 1).selectExpr(
        "lpad(string(id), 100000, 'a') AS text"
    )
    batch_stats = docs_df.mapInArrow(
        measure_batches, "texts BIGINT, size BIGINT"
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 200
    assert max(batch.size for batch in batch_stats) < TEXT_BATCH_BYTES + 200_000


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SIZE_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_SIZE_SETTING) == "32m"
