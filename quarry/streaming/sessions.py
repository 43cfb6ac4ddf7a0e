"""Sessions scoped to one stream.

A stateful stream fixes its number of state partitions from
``spark.sql.shuffle.partitions`` when it first starts, and keeps it for the
life of its checkpoint.  A number that the caller has set is used as it is.
Only a local session without one takes the machine's cores, as Spark's
default of 200 would make hundreds of tiny state files a batch there.  Each
stream is built in a new session that shares the SparkContext and carries
over the caller's runtime settings, so the caller's session is never changed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a batch uploads its changes only, and no row is looked up just to count it
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_session(spark: SparkSession, state_partitions: int | None = None, large_state: bool = False) -> SparkSession:
    """A session for building one stream, with ``state_partitions`` (default:
    as described above) as its shuffle and state partitions.  With
    ``large_state``, state that grows with the input, or with what one batch
    brings, is kept in RocksDB on the executors' disks instead of their heaps."""
    scoped = spark.newSession()
    settings = spark.conf.getAll
    for key, value in settings.items():
        if spark.conf.isModifiable(key):
            scoped.conf.set(key, value)
    if state_partitions is None and SHUFFLE_PARTITIONS not in settings and spark.sparkContext.master.startswith("local"):
        state_partitions = spark.sparkContext.defaultParallelism
    if state_partitions is not None:
        scoped.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    if large_state:
        for key, value in LARGE_STATE.items():
            scoped.conf.set(key, value)
    return scoped
