"""Session helpers: building a session for scripts and tests, and locating the
shared folder that jobs write their tables and stream checkpoints into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every barflow job expects.  Jobs still work when a caller's
#: session differs, because arithmetic uses null-safe built-ins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # the feature windows compile about 200 classes; with the usual 100 kept, every task compiles them again
    "spark.sql.codegen.cache.maxEntries": "1000",
}


#: Lets Spark delete the shuffle files of an execution when it has ended.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "barflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with barflow's defaults.

    ``spark.checkpoint.dir`` is left as the cluster configures it; only when it
    is unset and the master is local does this pick a scratch folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    if master.startswith("local") and SparkSession.getActiveSession() is None:
        conf.setdefault("spark.checkpoint.dir", tempfile.mkdtemp(prefix="barflow-ckpt-"))
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a fresh scratch folder; a cluster session without it is an error,
    because a machine-local folder would not survive an executor loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running barflow jobs")
        path = tempfile.mkdtemp(prefix="barflow-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job`` under the shared folder.
    Whoever writes there first creates it."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/barflow/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of the published table ``name`` under the shared
    folder: each run publishes a new version there, and readers take the last."""
    return f"{shared_dir(spark).rstrip('/')}/barflow/tables/{name}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet under a fresh folder in the shared folder
    and return the table read back.

    Jobs use this where one intermediate feeds several later steps: the work
    runs once, lineage is cut, and a lost executor re-reads files instead of
    recomputing the intermediate.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name) + "/table"
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.parquet(path)
