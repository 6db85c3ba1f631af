"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: ANSI casts make bad input fail the job, NTZ
# timestamps keep dates independent of the session time zone, adaptive
# execution sizes joins and partitions from runtime statistics.
JOB_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillroll") -> SparkSession:
    """A session for running jobs locally (tests, small runs)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Folders made for local sessions without the setting, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from spark.checkpoint.dir. Only a local session without the setting
    gets a fresh folder of its own; on a cluster the setting is required,
    since a machine-local folder would not survive a lost executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(context.applicationId) or context.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="tillroll-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared root."""
    stamp = datetime.now().strftime("%Y%m%d-%H%M%S")
    path = f"{shared_root(spark)}/tillroll/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Bytes of a file that one task reads while it cleans lines.
LINES_SPLIT = 8 << 20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read files in splits of LINES_SPLIT, unless the session sets a size of its own.

    Invoice lines take few bytes in a Parquet file and over twenty times as many
    in memory, so a split of Spark's usual size fills the memory of a task.
    """
    if spark.conf.get(_SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, str(LINES_SPLIT))
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT_SETTING)


def checkpoint_lines(lines: DataFrame) -> DataFrame:
    """Materialise lines that are cleaned from files, or figures about them, with little memory in each task."""
    with small_splits(lines.sparkSession):
        return reliable_checkpoint(lines)


def store_lines(lines: DataFrame) -> DataFrame:
    """Write lines that are cleaned from files to the shared folder, with little memory in each task, and read them back.

    Later steps read only the columns they use, and Parquet takes a fraction of
    the bytes of a checkpoint.
    """
    path = f"{new_run_folder(lines.sparkSession, 'lines')}/lines"
    with small_splits(lines.sparkSession):
        lines.write.parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def load_time(load_ts: datetime | None) -> datetime:
    """The load time of a job: the given one, or now to the second."""
    return load_ts or datetime.now().replace(microsecond=0)
