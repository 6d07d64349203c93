"""Spark session setup, task sizing, and fault-tolerant caching and checkpointing."""

import math
import re
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A million till rows take about 16 MB in Parquet, and about 250 MB while a task sorts them.
ROWS_PER_TASK_SETTING = "spark.tillhouse.rowsPerTask"
ROWS_PER_TASK = 1_000_000
_STORED_BYTES_PER_ROW = 16
_MIN_SPLIT_BYTES = 2**20

# These settings must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prevent checkpoint files from accumulating in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One merge generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Cluster and ``spark-submit`` settings take precedence over these defaults.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few hour or date partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state holds hours of operation IDs, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_MAX_TASKS_PER_CORE = 8
_cache_setting_lock = Lock()

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Override reference counts and original values, keyed by (session, setting), and their lock.
_holders = Counter()
_originals = {}
_holding = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and parallelism to ``spark-submit``."""
    builder_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=builder_settings)
        .getOrCreate()
    )
    explicit_settings = builder_settings | dict(spark.sparkContext.getConf().getAll())
    for name in DEFAULT_SETTINGS.keys() - explicit_settings.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the working folder accessible to all executors.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def bounded_tasks(*sessions: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily scale the task count with ``rows`` to keep tasks from spilling.

    Caps the input split size and configures enough shuffle partitions. A streaming micro-batch
    has its own session, so pass it along with the session used for the tables.
    """
    with ExitStack() as stack:
        for spark in dict.fromkeys(sessions):
            stack.enter_context(_override_settings(spark, _task_settings(spark, rows)))
        yield


@contextmanager
def bounded_scan(source: DataFrame, rows: int) -> Iterator[None]:
    """Temporarily reduce the input split size if ``source`` yields too many rows per task.

    Spark splits files by bytes, but sort memory depends on row count, and duplicates compress very
    well. If split sizes tie on maximum rows per task, as they do within a single row group, the
    largest is used.
    """
    spark = source.sparkSession
    rows_per_task = _rows_per_task(spark)
    split_bytes = _bytes(spark.conf.get(_MAX_PARTITION_BYTES_SETTING))
    max_rows_by_split = {
        split_bytes: (
            _max_task_rows(source, split_bytes) if rows > rows_per_task else rows
        )
    }
    while (
        max_rows_by_split[split_bytes] > rows_per_task
        and split_bytes > _MIN_SPLIT_BYTES
    ):
        split_bytes = max(split_bytes // 2, _MIN_SPLIT_BYTES)
        max_rows_by_split[split_bytes] = _max_task_rows(source, split_bytes)
    with _override_settings(
        spark,
        {
            _MAX_PARTITION_BYTES_SETTING: min(
                max_rows_by_split, key=max_rows_by_split.get
            )
        },
    ):
        yield


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers so a task can write a few partitions without a sort."""
    max_writers = (
        int(spark.conf.get(_MAX_FILE_WRITERS_SETTING))
        or DEFAULT_SETTINGS[_MAX_FILE_WRITERS_SETTING]
    )
    return _override_settings(spark, {_MAX_FILE_WRITERS_SETTING: max_writers})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed.

    Partitioning is preserved so joins can reuse it. Spark may coalesce small partitions, as it does
    for uncached data, only if the session has far more shuffle partitions than cores.
    """
    spark = rows.sparkSession
    over_partitioned = _is_over_partitioned(spark)
    with _cache_setting_lock:
        original_value = spark.conf.get(_COALESCE_CACHED_PARTITIONS_SETTING)
        spark.conf.set(
            _COALESCE_CACHED_PARTITIONS_SETTING,
            "true" if over_partitioned else original_value,
        )
        try:
            rows.persist()
        finally:
            spark.conf.set(_COALESCE_CACHED_PARTITIONS_SETTING, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, since each alone would underutilize the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _is_over_partitioned(spark: SparkSession) -> bool:
    """Return whether shuffle partitions far outnumber cores and AQE coalescing is enabled."""
    max_partitions = _MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)) > max_partitions
        and spark.conf.get(_COALESCE_PARTITIONS_SETTING) != "false"
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def _max_task_rows(source: DataFrame, split_bytes: int) -> int:
    """Return the maximum number of rows any task reads at the given split size."""
    with _override_settings(
        source.sparkSession, {_MAX_PARTITION_BYTES_SETTING: split_bytes}
    ):
        partition_counts_df = source.groupBy(spark_partition_id()).count()
        return partition_counts_df.agg(zeroifnull(F.max("count"))).first()[0]


def _task_settings(spark: SparkSession, rows: int) -> dict[str, object]:
    rows_per_task = _rows_per_task(spark)
    split_bytes = max(rows_per_task * _STORED_BYTES_PER_ROW, _MIN_SPLIT_BYTES)
    settings = {
        _MAX_PARTITION_BYTES_SETTING: min(
            split_bytes, _bytes(spark.conf.get(_MAX_PARTITION_BYTES_SETTING))
        )
    }
    required_partitions = math.ceil(rows / rows_per_task)
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )
    if required_partitions > min(
        current_partitions, spark.sparkContext.defaultParallelism
    ):
        num_partitions = (
            required_partitions
            if _is_over_partitioned(spark)
            else max(required_partitions, current_partitions)
        )
        settings |= dict.fromkeys(
            (_SHUFFLE_PARTITIONS_SETTING, _INITIAL_PARTITIONS_SETTING), num_partitions
        )
        # AQE coalesces partitions by compressed size, which is a poor proxy for row count.
        settings[_COALESCE_PARTITIONS_SETTING] = "false"
    return settings


def _bytes(size: str) -> int:
    """Parse a Spark size string, such as ``128m``, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override settings. If contexts overlap, the last to exit restores them."""
    with _holding:
        for name, value in settings.items():
            _originals.setdefault((spark, name), spark.conf.get(name, None))
            _holders[spark, name] += 1
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _holding:
            for name in settings:
                _holders[spark, name] -= 1
                if not _holders[spark, name]:
                    del _holders[spark, name]
                    if (original_value := _originals.pop((spark, name))) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, original_value)
