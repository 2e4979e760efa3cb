"""Session settings the jobs read, and the settings they recommend."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# from measured stage sizes (broadcasting only a side proven small), splits
# skewed partitions and coalesces small ones.
# Arrow batches to Python are also capped in bytes, since one row can be a
# whole data file.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named in `spark.checkpoint.dir`, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Folder for `checkpoint()` and job scratch tables.

    Uses `spark.checkpoint.dir` when the session names one. A local-mode
    session without it (a test or a notebook) gets a fresh temporary folder;
    a cluster session without it is refused, since a machine-local folder is
    not visible to executors.
    """
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active
    current = checkpoint_dir(spark)
    if not current:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="silverkiln-checkpoints-")
    spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate tables, under the checkpoint folder."""
    import uuid

    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, with known
    sizes, and a lost executor repeats one step only.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The operators run Python on executors (CSV splitting, object storage
    access), and those functions are pickled by reference to this package.
    Where it is not installed on the executors, a zip of it is added with
    `addPyFile`, once per context; executors fetch the archive from the
    driver, never from the driver's local folder.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="silverkiln-pyfiles-")
    archive = os.path.join(folder, "silverkiln.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, names in os.walk(package):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
