"""Session settings the jobs are designed around.

The jobs never set session options themselves; a deployment applies these when
it builds the session (``spark-submit --conf`` or ``SparkSession.builder``).
``cluster_settings`` sizes shuffles for the input volume; the values are
starting points for tables in the tens to hundreds of terabytes.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
# Bytes of Parquet read per scan task.
SCAN_PARTITION_BYTES = 512 * 1024 * 1024
# Least initial shuffle partition count, for small inputs.
MIN_SHUFFLE_PARTITIONS = 200


def cluster_settings(input_bytes: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a cluster run over roughly ``input_bytes`` of raw tables.

    - Adaptive execution coalesces small shuffle partitions, switches joins to
      broadcast when a side turns out small at run time, and splits skewed
      partitions of sort-merge joins (a user holding a large share of rows).
    - The initial shuffle partition count is sized so that the largest
      exchange (at most the size of the input) lands near the advisory
      partition size, whatever the volume; coalescing then shrinks it for
      small stages. Pass the size of the largest exchange instead of the input
      where column pruning makes it much smaller.
    - Streams keep their state in RocksDB, off the JVM heap.
    - ``spark.checkpoint.dir`` must be shared storage: reliable checkpoints,
      exports and stream state default to folders under it.
    """
    wanted = math.ceil(input_bytes / ADVISORY_PARTITION_BYTES)
    partitions = max(MIN_SHUFFLE_PARTITIONS, wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.ui.enabled": "false",
    }
