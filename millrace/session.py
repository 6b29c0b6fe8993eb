"""Session helpers: table loading, the UTC convention and the shared checkpoint folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings for a large cluster (about 100 TB of input on ~1000 executors). Shuffle partitions start high and
# adaptive execution coalesces them to ~256 MB each and splits skewed join partitions; scan splits are 256 MB;
# checkpoint files are removed once their data is no longer referenced; streaming state (the per-id dedup state
# grows with the ids seen) lives in RocksDB rather than on the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "millrace",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling, no UI.

    Pass ``extra=CLUSTER_CONF`` (minus ``master``) when building a session for a cluster.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All plant timestamps are UTC; day and hour buckets and printed times follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` and make sure the session runs in UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint folder). When neither is set, a
    folder under the warehouse directory is used. On a cluster that folder must be shared storage too: a warehouse on
    the local disk is refused there, because other machines could not read what one of them wrote.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", sc.master) and re.match(r"file:|/|(?![a-z0-9+.-]+:)", warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder: {warehouse} is local to one machine")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root, unique to one call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step reads the same rows twice and must see the same partition layout, for example when
    partition-level summaries are joined back onto the rows they came from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like a checkpoint, but keeps the columnar layout, so later steps read only what they use, and
    computes ``df`` once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session) for functions that run in them.

    On a cluster where the package is installed on every node this only adds a small archive.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    if getattr(sc, "_millrace_shipped", False):
        return
    import millrace

    package_dir = os.path.dirname(os.path.abspath(millrace.__file__))
    staging = tempfile.mkdtemp(prefix="millrace-code-")
    archive = shutil.make_archive(os.path.join(staging, "millrace"), "zip", os.path.dirname(package_dir), "millrace")
    sc.addPyFile(archive)
    sc._millrace_shipped = True
