"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
FILE_ROWS = 1 << 16  # small enough for files to be dealt evenly to the tasks that read them


def build_session(app: str = "cohortkit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session tuned for wide coded tables.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, which is what keeps small fitted tables broadcast and large ones
    sort-merged without hand tuning.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let Spark run operators one by one where their joint code would be too long.

    The JVM interprets methods above 8,000 bytes instead of compiling them, and
    person tables are wide enough to need longer ones.  A limit that the
    session sets itself is kept.
    """
    if spark.conf.get(METHOD_LIMIT) == "65535":
        spark.conf.set(METHOD_LIMIT, "8000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and write intermediate tables only below this folder, so
    that any executor can read them back after another one is lost.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read")
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str, stable_key: str | None = None) -> str:
    """A folder below the checkpoint root for one job's outputs.

    With ``stable_key`` the folder name is derived from it, so a rerun of the
    same job over the same input finds its earlier state (used by streams that
    must resume).  Without it every call gets a fresh folder.
    """
    if stable_key is None:
        suffix = uuid.uuid4().hex[:12]
    else:
        suffix = hashlib.sha1(stable_key.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cohortkit/{name}-{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once below the checkpoint root and read from there.

    For tables that later steps read several times: they are computed once, fill
    no executor's memory, and outlive a lost executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return df.sparkSession.read.parquet(path)
