"""Session settings the library's plans are designed around.

The caller owns the session; these are the values to start a cluster session
with (``SparkSession.builder.config(map=recommended_settings(...))``).
"""

from __future__ import annotations


def recommended_settings(shuffle_partitions: int = 2000, broadcast_mb: int = 64) -> dict[str, str]:
    """Settings for large inputs.

    - Adaptive execution re-plans joins from measured sizes: small sides
      (per-prescriber means, per-file CSV headers, group totals) are broadcast
      when under ``broadcast_mb``, and skewed partitions of sort-merge joins are
      split, which covers a prescriber or state holding a large share of rows.
    - Shuffle partitions start high and are coalesced at run time to the
      advisory size, so partitions fit executor memory at any scale.
    - Checkpoint files of the exact-rank operators are removed once their
      DataFrames are no longer referenced.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
