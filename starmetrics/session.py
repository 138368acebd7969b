"""Session settings and the shared folder for tables and checkpoints."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

# Settings the warehouse jobs are designed for: adaptive execution re-plans
# joins from measured sizes, splits skewed join partitions (hot customers and
# parts), and coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per ship date and order) kept in RocksDB,
    # off the JVM heap, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


MANY_PARTITIONS = 10_000


def scale_conf(input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024,
               min_partitions: int = 8) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    Starts shuffles with about one partition per ``target_partition_bytes`` of
    input, so that no task has to spill a huge partition; adaptive execution
    then coalesces small ones towards the same advisory size.  A shuffle has as
    many blocks as map tasks times partitions, so beyond ``MANY_PARTITIONS`` both
    the number and the size of partitions grow with the square root of the input.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    if partitions > MANY_PARTITIONS:
        partitions = math.isqrt(partitions * MANY_PARTITIONS)
        target_partition_bytes = -(-input_bytes // partitions)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "starmetrics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints, shared by all executors.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs store their tables and stream checkpoints below it.  Only a
    single-machine ``local`` session without one gets a fresh temporary
    folder; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor shares"
    )
