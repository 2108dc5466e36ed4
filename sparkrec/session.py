"""Session helpers: a local session for tests and a shared scratch root.

Jobs never pick a machine-local folder on their own.  Scratch space for
checkpoints, persisted stages and streaming state lives under the folder the
cluster names in ``spark.checkpoint.dir``; only when that setting is unset
(a laptop or a test) is a private temporary folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sparkrec") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="sparkrec-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/sparkrec/{name}-{uuid.uuid4().hex[:12]}"


def passing_folder(spark: SparkSession) -> str:
    """The application's own folder under the checkpoint root for tables that no later application reads.

    It is made on first use and deleted when the driver's JVM ends, so results
    that still read such tables stay valid until then.
    """
    sc = spark.sparkContext
    if not hasattr(sc, "_sparkrec_passing"):
        path = scratch_path(spark, "passing")
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        sc._sparkrec_passing = path
    return sc._sparkrec_passing


_SHIPPED_FLAG = "spark.sparkrec.packageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make the ``sparkrec`` package importable by Python workers, once per context.

    Executors run the library's pandas UDFs; when the package is not installed
    on them, a zip of it is added with ``addPyFile`` (the programmatic
    ``--py-files``).
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_FLAG, "false") == "true" or getattr(sc, "_sparkrec_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="sparkrec-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "sparkrec"), "zip", os.path.dirname(package_dir), "sparkrec")
    sc.addPyFile(archive)
    sc._sparkrec_shipped = True
