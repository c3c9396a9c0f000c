"""Test that Arrow batches sent to Python tasks stay bounded regardless of partition size."""

import pyarrow as pa

from ledgerloom.llm.batches import limit_arrow_batch_size


def test_arrow_batch_size_is_bounded_for_large_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    large_rows_df = spark.range(0, 40, 1, 1).selectExpr(
        "repeat('x', 500000) || id AS text"
    )
    with limit_arrow_batch_size(spark):
        batch_stats = large_rows_df.mapInArrow(
            measure_batches, "rows long, size long"
        ).collect()
    assert sum(batch.rows for batch in batch_stats) == 40
    assert max(batch.size for batch in batch_stats) < 5 * 2**20
