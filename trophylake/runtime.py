"""Spark runtime utilities: session setup, shared scratch storage and concurrent job submission."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DEFAULT_WORKERS = 6

# These must be set before the application starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and iterations rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These apply unless overridden by the cluster or ``spark-submit``.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ids and dates compress well, so one megabyte holds many rows; split small tables into more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A hot key's rows are similar and compress well, so byte size understates skew; lower the split thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when the lookup side has small partitions, to avoid sorting the history table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_folder_lock = threading.Lock()


def build_session(
    app_name: str = "trophylake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Storage, catalog and sizing come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    effective_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = builder.config(map=effective_settings).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if key not in effective_settings and not spark.sparkContext.getConf().contains(
            key
        ):
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_temp_folder(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="trophylake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_concurrent_writers(rows: DataFrame, max_open_files: int) -> DataFrame:
    """Return ``rows`` configured to write with one open file per partition instead of sorting within each task.

    A task that exceeds ``max_open_files`` partitions sorts its remaining rows. Spark exposes this only as a session
    setting, and changing it breaks in-flight writes in other threads, so the DataFrame is bound to a new session.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        # Attaching to a running application can leave static configs in a session, where they have no effect.
        with suppress(AnalysisException):
            writer_session.conf.set(key, value)
    writer_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", max_open_files)
    rows.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that are compute-heavy relative to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small tables don't leave the cluster idle.

    Results preserve the order of ``items``. After a failure, pending items are skipped, running jobs
    finish, and the first error is raised.
    """
    failed = threading.Event()

    def run_job(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return job(item)
        except Exception:
            failed.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
    return [future.result() for future in futures]
