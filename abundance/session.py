"""Session-level helpers: the shared folder for written tables and checkpoints,
and the package for Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A cluster must name one: written tables and checkpoints have to outlive
    any single executor.  Only a local-mode session without the setting gets
    a fresh private folder, which is then recorded in the session.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by the cluster"
            )
        path = tempfile.mkdtemp(prefix="abundance-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This computes ``df`` once, cuts its lineage and survives lost executors.
    Later steps read only the columns that they need.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable in the executors' Python workers.

    Functions run by ``mapInPandas`` are pickled by reference to their module,
    so the workers must be able to import it.  The package folder is zipped
    once per session on the driver's own disk and handed to ``addPyFile``,
    which sends it to every executor.  Where the package is installed on the
    executors already this is harmless.
    """
    package_dir = os.path.abspath(package_dir)
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="abundance-package-"), f"{name}.zip")
    parent = os.path.dirname(package_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
