"""Where jobs keep what they write when the caller names no folder.

Stored reports, new table versions and snapshots go under one root. It is
``spark.staffline.store`` when the session sets it, else a folder inside the
session's warehouse directory, which is shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.staffline.store", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/staffline"
