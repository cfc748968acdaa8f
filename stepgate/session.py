"""Session helpers: building a session for local use and finding shared folders.

Jobs that write intermediate tables or streaming checkpoints put them below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session may
fall back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "stepgate") -> SparkSession:
    """A session for a single machine, with the settings the jobs assume."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session gets a
    fresh folder of its own (recorded in the setting); a cluster session fails,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd")
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="stepgate-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as Parquet to a new folder below the checkpoint folder and
    returns it read back, with its lineage cut: later plans start from these
    rows instead of re-deriving them, the rows are computed once, and a lost
    executor costs a re-read, not a recomputation."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
