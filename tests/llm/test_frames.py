import pyarrow as pa
from pyspark.sql import functions as F

from ratelake.llm.frames import BATCH_BYTES, store


def test_store_limits_arrow_batch_size_and_restores_session_conf(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3_000, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 2_500)
    )
    original_conf = spark.conf.getAll
    sizes = [
        row.size
        for row in store(texts_df.mapInArrow(measure_batches, "size long")).collect()
    ]
    assert sum(sizes) > 6 * BATCH_BYTES and max(sizes) < 1.1 * BATCH_BYTES
    assert spark.conf.getAll == original_conf
