"""Spark session setup, reliable checkpointing to shared storage, and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits partitions skewed by large files or price types, in both joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # This timestamp type supports row group pruning; Spark's default (INT96) does not.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load compiles a few hundred generated classes, which every micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHIP_LIBRARY_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("pricedock")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        # A package imported from an archive was already distributed via ``--py-files``.
        if package_dir.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
                for module_path in package_dir.rglob("*.py"):
                    zip_file.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            spark.sparkContext.addPyFile(str(archive_path))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pricedock-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists. Supports any file system Spark can read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
