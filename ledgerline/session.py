"""Session settings and the shared folder that jobs write their own files under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 1_000_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session with adaptive execution on and the web UI off, for runs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs keep their checkpoints, conflict tables and other outputs below it, so every
    executor can reach them and they survive the loss of any one machine. The folder is
    also made the context's checkpoint folder, so reliable checkpoints land there.

    Only a session with a local master, whose executors all run on this machine, may go
    without the setting; it then gets a fresh folder of its own. On a cluster a missing
    setting is an error, never a machine-local fallback.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="ledgerline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    A join on the result shuffles both sides, so adaptive execution can split a hot key; the
    output of an aggregate would keep its partitioning and with it all rows of the key in one task.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, a million of ``rows`` to a task, if the usual tasks would get more.

    Adaptive execution sizes tasks by compressed bytes. Rows of a few numbers take many times as much once
    they are sorted or grouped, so a task's memory would grow with the table.
    """
    tasks = rows // TASK_ROWS
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df


def in_order(df: DataFrame, rows: int, *order: Column | str) -> DataFrame:
    """Sort ``df``, a million of ``rows`` to a task, if the usual tasks would get more."""
    tasks = rows // TASK_ROWS
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks > usual else df.orderBy(*order)


def looked_up(df: DataFrame) -> DataFrame:
    """Mark a table for a join in which each row of the other side is looked up in it.

    Only this table then takes memory, and the other side is not sorted. Up to a million rows go to every
    task; of a larger table, each task holds its share.
    """
    return F.broadcast(df) if df.count() <= TASK_ROWS else df.hint("shuffle_hash")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store Spark reads it from."""
    try:
        spark.read.format("binaryFile").load(path).select("path").isEmpty()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
