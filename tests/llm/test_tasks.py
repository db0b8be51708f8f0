from pyspark.sql import functions as F

from tallymark.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    map_groups,
    configure_arrow_batch_size,
)
from tests.support.comparison import rows

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_without_splitting_rows_or_groups(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(2_000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )

    batch_sizes_df = map_batches(
        texts_df,
        lambda batches: ({"texts": [len(batch)]} for batch in batches),
        "texts long",
    )
    max_batch_rows, total_rows = batch_sizes_df.agg(
        F.max("texts"), F.sum("texts")
    ).first()
    assert total_rows == 2_000 and max_batch_rows * 10_000 < 3 * SLICE_BYTES
    assert rows(
        map_groups(
            texts_df, "text", lambda group: {"texts": [len(group)]}, "texts long"
        )
    ) == {(2_000,): 1}


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "32m"
