"""Session helpers: a local session for tests and scripts, and the shared work folder.

Jobs that must write intermediate tables (lineage cuts, prepared stages, saved models)
write below the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder is shared storage; the library never invents a machine-local folder there.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "sparkprep", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the tests expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local-mode
    session without one gets a fresh folder of its own, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkprep-ckpt-"))
        root = sc.getCheckpointDir()
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique output path below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}sparkprep/{name}-{uuid.uuid4().hex[:12]}"


def file_system_of(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow file system and plain path of a file or folder: a mounted disk, HDFS or an object store."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
