"""Session helpers: a configured local session for tests and tools, and the shared work folder.

Library code never creates a session; callers pass one.  Intermediate tables, models and
streaming checkpoints live under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SMALL_SPLIT_BYTES = 16_000_000
_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ctrlab", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for ctrlab: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset on a local session
    (tests, a laptop) a private temporary folder is created once per application and
    registered as the checkpoint folder.  On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: ctrlab needs a shared folder for checkpoints, "
            "intermediate tables and streaming state on a cluster")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="ctrlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[app], "checkpoints"))
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_root(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, for tables that several steps read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "models", tag)``."""
    return "/".join([shared_root(spark), "ctrlab", *parts])


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table, for large tables that steps read some columns or rows of."""
    path = work_path(df.sparkSession, "intermediate", run_tag())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Read files in splits of at most SMALL_SPLIT_BYTES meanwhile.

    For steps that unpack narrow, well compressed rows into objects many times their size.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dataset_tag(tables_dir: str) -> str:
    """A short stable tag for a tables folder, used to keep outputs of different inputs apart."""
    base = os.path.basename(tables_dir.rstrip("/")) or "tables"
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def run_tag() -> str:
    """A fresh tag for outputs that must not collide between runs."""
    return uuid.uuid4().hex[:12]
