import pyarrow as pa
from pyspark.sql import functions as F

from ratelake.llm.batches import map_batches
from ratelake.llm.frames import BATCH_BYTES, ARROW_BATCH_BYTES_CONF
from ratelake.session import setting


def batch_sizes(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3_000, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 2_500)
    )
    return [
        row.size
        for row in map_batches(texts_df, measure_batches, "size long").collect()
    ]


def test_map_batches_limits_batch_size_by_default(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    sizes = batch_sizes(spark)
    assert sum(sizes) > 6 * BATCH_BYTES and max(sizes) < 1.1 * BATCH_BYTES


def test_map_batches_respects_session_batch_size_limit(spark):
    with setting(spark, ARROW_BATCH_BYTES_CONF, f"{3 * BATCH_BYTES}b"):
        assert max(batch_sizes(spark)) > 2 * BATCH_BYTES
