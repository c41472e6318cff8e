"""Utilities for Spark session configuration, checkpointing and execution control."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, monotonically_increasing_id
from pyspark.sql.types import StructType

from casemill.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BYTES = 4 * 2**20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTING_LOCKS: dict[str, RLock] = {}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("casemill")
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. A per-key lock serializes concurrent overrides."""
    with _SETTING_LOCKS.setdefault(name, RLock()):
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default allows 10,000 full documents per batch, and a Python worker needs several times
    their size in memory. The config is not restored, because Spark reads it at execution time.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, str(DEFAULT_ARROW_BYTES))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="casemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/casemill-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet so the optimizer gets accurate size statistics.

    A regular checkpoint inherits its plan's size estimate. With iterative self-joins, the number of
    digits in that estimate grows exponentially, until planning takes longer than execution. The
    files are kept until the application exits.
    """
    spark = df.sparkSession
    path = files.create_temp_dir(spark, get_checkpoint_dir(spark))
    df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Ensure a scan has at least one partition per core before expensive text processing."""
    num_cores = get_core_count(df.sparkSession)
    return (
        df.repartition(num_cores, unique_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def row_index_in_partition() -> Column:
    """Return the 0-based row index per partition (low 33 bits of monotonically_increasing_id)."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, preventing the optimizer from inlining ``expr`` into downstream filters."""
    return df.withColumn(name, explode(array(expr)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
