"""Session helpers: one place that decides how a Spark session is configured.

Every job in the library runs on a session the caller owns. ``build_session`` is a
convenience for command-line runs and tests; ``work_folder`` hands out fresh output
folders under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of the library relies on: UTC wall times, adaptive query
# execution (partition coalescing and skew-join splitting at run time) and Arrow
# batches for the few Pandas UDFs.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fathom",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_folder(spark)
    return spark


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a private one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can reach; the
    library reads it and never overrides it. Local-mode runs and tests that leave it unset
    get a fresh folder of their own; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage every executor can reach")
        folder = tempfile.mkdtemp(prefix="fathom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_folder(spark)}/fathom-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back.

    What follows starts from the files: a lost executor never makes earlier stages run again, a
    table used twice is computed once, and joins are planned with its real size. A per-key table
    joined this way can be broadcast, or its hot keys are split at run time; as the output of an
    aggregation inside the same plan it could not.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
