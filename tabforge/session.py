"""Session settings and shared output locations.

Jobs that write tables, cut lineage or keep streaming progress do so below
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session (or the SparkContext when it was set
    there). On a cluster it is an error when neither names one: a
    machine-local temporary folder would not survive the loss of an executor.
    A local-mode session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for outputs and checkpoints"
            )
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        root = tempfile.mkdtemp(prefix="tabforge-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back, for steps that read it again.

    Unlike a cached plan, the copy is never taken for a later read of a table
    that has changed since, and it survives lost executors.
    """
    path = fresh_path(df.sparkSession, "settled", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Batch functions defined in the package are pickled by reference, so the
    workers must import it. The package is zipped once per SparkContext and
    added with ``addPyFile`` (what ``--py-files`` does at submit time).
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="tabforge-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "tabforge"), "zip", root_dir=pkg.parent, base_dir=pkg.name)
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
