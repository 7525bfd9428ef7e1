"""Session helpers: a configured SparkSession and per-run storage folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "failscope", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: adaptive execution (runtime
    re-planning, skew splitting, partition coalescing), UTC days and no UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables between steps, checkpoint lineage or keep
    streaming progress write below it. A local session without the setting
    gets a fresh temporary folder; a cluster session must name one.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="failscope-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the storage root."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{storage_root(spark)}/failscope/{job}/{uuid.uuid4().hex}")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return folder.toString()


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage,
    for results that several later steps read (never kept only on executors,
    so losing an executor does not lose them)."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
