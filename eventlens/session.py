"""Session settings eventlens relies on."""

from __future__ import annotations

import os

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Dates, windows and timestamp literals are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Streaming checkpoints and lineage cuts go there. It must be on storage all
    executors and the driver share; it is never replaced by a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def submitted(key: str) -> str | None:
    """A setting given to spark-submit or in Spark's defaults file; None outside such a launch."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return None
    SparkContext._ensure_initialized()
    return SparkConf().get(key)


def build_session(master: str | None = None, app: str = "eventlens", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution, no UI).

    A running session is used as it is, and settings submitted with the job win over the ones here;
    only an explicit master or ``extra`` replaces them. Without any master the session is local.
    checkpoint_dir is applied only when the cluster has not named one.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        defaults = {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.ui.enabled": "false",
            "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
        }
        settings = {k: v for k, v in defaults.items() if submitted(k) is None}
        settings |= {"spark.sql.session.timeZone": "UTC"} | ({"spark.master": master} if master else {}) | (extra or {})
        spark = SparkSession.builder.appName(app).config(map=settings).getOrCreate()
        spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    if checkpoint_dir and not (spark.sparkContext.getCheckpointDir()
                               or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
