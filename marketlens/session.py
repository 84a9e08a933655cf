"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "marketlens", cores: str = "*") -> SparkSession:
    """A local session for trying the jobs on one machine (no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; raw times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, from the session.

    A cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder, since there every executor
    shares the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Later jobs read the written files, so a lost executor cannot make them
    see a different row order or partitioning than the first job did.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's tables under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/marketlens-{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it from there.

    Later steps start from the written files, so no lost executor makes them
    compute the rows anew, perhaps in another order.
    """
    path = output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_output(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
