"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def build_session(master: str | None = None, app_name: str = "riskflow",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = "16g") -> SparkSession:
    """Create or reuse a session with the settings every riskflow job assumes.

    UTC session time (timestamps in the tables are UTC), adaptive execution on so that
    shuffles are coalesced and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        # only takes effect when this call starts the JVM (local sessions)
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Jobs write intermediate tables and stream checkpoints below it, so that a lost
    executor never loses state.  It must be configured; riskflow never falls back to a
    machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; riskflow needs a shared folder "
                           "for checkpoints and job outputs")
    return path.rstrip("/")


def work_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The output folder of ``job`` over the tables at ``tables_dir``, the same on every run.

    A later run replaces the output of an earlier one.  The folder lies below
    ``riskflow.outputDir`` when set, else below ``<checkpoint root>/riskflow``, under a key
    derived from the fully qualified location of the tables.
    """
    root = spark.conf.get("riskflow.outputDir", None) or checkpoint_root(spark) + "/riskflow"
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = hashlib.sha1(files.makeQualified(source).toString().encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{job}/{key}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used at stage boundaries of long jobs: later stages restart from the checkpoint
    rather than from the raw sources when an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def finished(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces earlier output with the rows of ``df``.

    The rows are computed into the checkpoint folder first, so a job that fails while
    computing them leaves the earlier output as it was.
    """
    return cut_lineage(df).write.mode("overwrite")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the riskflow package importable by Python workers, once per application.

    Operators that run Python inside tasks (``mapInPandas``) pickle references to
    riskflow functions; executors need the package.  When it is not already importable
    there (installed on the cluster image), a zip of the package is added to the
    application with ``addPyFile`` and Spark distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or spark.conf.get("riskflow.packageInstalled", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="riskflow-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("riskflow", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
