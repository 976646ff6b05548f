"""Session helpers: time zone, shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every timestamp in the models is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str = "local[*]", app: str = "starloom", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for the pipelines: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs and lineage cuts go below it. When the setting is missing on a
    local session (tests, laptops) a private folder is created and registered;
    on a cluster the setting is required, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not folder:
        try:
            folder = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            folder = None
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            folder = current.rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/starloom/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back.

    Use it where a result feeds several passes and must read the same in each
    (numbering, two-pass keys), or where a lost executor should not replay a
    long plan. Parquet keeps the copy columnar and compressed, and later
    passes read only the columns they need.
    """
    spark = df.sparkSession
    path = run_dir(spark, "lineage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
