"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and aggregations from runtime sizes: it turns
joins against small current-term slices into broadcasts, coalesces small
shuffle partitions and splits skewed join partitions. The jobs rely on it
instead of hard-coding join strategies.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication and aggregation state on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``shuffle_partitions`` is the starting partition count adaptive execution
    coalesces from; size it so one partition of the largest shuffle fits an
    executor core's memory share (for example total shuffle bytes / 128 MB).
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
