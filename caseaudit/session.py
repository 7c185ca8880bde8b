"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and job output without an explicit
    location go there, so every executor can reach them.  The setting is read
    from the session.  Only a local-mode session without the setting gets a
    fresh private folder; on a cluster a missing setting is an error, because
    a machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        current = tempfile.mkdtemp(prefix="caseaudit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "caseaudit") -> SparkSession:
    """A local session with the settings the audits are tuned for.

    Adaptive execution re-plans joins at runtime (broadcasting only sides
    whose measured size is under the threshold) and splits skewed partitions;
    timestamps are read without a time zone.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files under ``paths`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return int(total)


def shuffle_partitions_for(total_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           floor: int = 8) -> int:
    """A shuffle partition count that keeps each partition near ``target_bytes`` of input.

    Adaptive execution then coalesces partitions that turn out small, so
    erring high is cheap while erring low spills.
    """
    wanted = -(-int(total_bytes) // int(target_bytes))
    return max(floor, wanted)
