"""A SparkSession configured for these jobs on a cluster.

Settings that matter at scale:

* adaptive execution with partition coalescing and skew-join splitting: the
  shuffles here are mostly small (partial aggregates), and AQE merges their
  partitions at run time, while the few large ones (de-duplicating row
  numbers or message digests) get enough partitions to stay in memory;
* ``shuffle_partitions`` as the upper bound AQE coalesces down from; size it
  for the largest shuffle (about 128 MB of shuffle data per partition);
* ``maxPartitionBytes`` for scan splits;
* the UI off and UTC session time, so timestamps mean the same everywhere.

``spark.checkpoint.dir`` must name a folder every executor and the driver
share; models, stream checkpoints and intermediate topics live under it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, max_partition_mb: int = 256) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(max_partition_mb * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "tarmac", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 2000, rocksdb_state: bool = False, **extra: str) -> SparkSession:
    """Get or create a session with :func:`recommended_conf` and ``extra`` settings.

    ``rocksdb_state`` keeps streaming state in RocksDB on local disk instead
    of executor memory; choose it before a stream's first start, since a
    checkpoint stays bound to the state store it was written with.
    """
    builder = SparkSession.builder.appName(app)
    conf = {**recommended_conf(shuffle_partitions), **(ROCKSDB_STATE if rocksdb_state else {}), **extra}
    for k, v in conf.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
