"""Session helpers: a local session for scripts and tests, and the shared scratch folder.

Jobs that write tables (appends, deletes, checkpoints) put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private folder of its own, since there the machine is the cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "tracelake", **conf: str) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder; a cluster session
    without it is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tracelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new, unique folder under the checkpoint root for one run of one job;
    Spark's writers create it."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so iterative plans stay short and survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
