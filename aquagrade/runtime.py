"""Session-level helpers: shared scratch space, caching, size checks and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Config for sessions started by CLI commands. Checkpoints are cleaned up once they are no longer referenced.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SETTINGS_LOCK = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aquagrade-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/aquagrade/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin a scan's partition boundaries across jobs without materialising it.

    Spark would otherwise recompute the file splits for each job, based on the cores available at the time.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


@contextmanager
def in_own_session(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in an isolated session whose SQL config overrides do not affect queries in other threads."""
    spark = rows.sparkSession
    view_name = f"aquagrade_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context, unless it is already cached.

    Lineage is preserved, so cached blocks can be recomputed after executor loss.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, holding a lock so that threads cannot revert each other's overrides."""
    with _SETTINGS_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def repartition_small_scan(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work; `key_columns` must form a unique key.

    A scan with more partitions than cores already saturates the cluster and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.select(*key_columns).rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *key_columns)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds `limit` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Using Arrow keeps Python workers out of the query plan."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], object]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark actions on at most `max_workers` threads and return their results in submission order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
