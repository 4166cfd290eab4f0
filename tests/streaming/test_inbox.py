from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from faregate.streaming.inbox import Inbox


def test_single_partition_input_is_replayed_in_order_with_multiple_files_per_batch(
    spark, tmp_path
):
    df = spark.range(0, 300_000, 1, 1)
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            tuple(batch_df.agg(F.min("id"), F.max("id"), count("*")).first())
        )

    Inbox(spark, str(tmp_path), df.schema).replay_in_order(
        df, "id", record_batch_stats, deliveries=2
    )
    assert batch_stats == [(0, 149_999, 150_000), (150_000, 299_999, 150_000)]
    files = Path(tmp_path, "deliveries").glob("*/*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        50_000,
        50_000,
        100_000,
        100_000,
    ]
