"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from casemill.runtime import setting
from casemill.sources.outputs import OutputFolder
from casemill.sources.saved import batch_tag

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    writer: DataStreamWriter, out: OutputFolder, checkpoint_name: str
) -> None:
    """Process all available input, checkpointing progress in ``out`` under ``checkpoint_name``.

    State grows with the number of cases or terms, so it is kept off-heap in RocksDB unless the
    session configures a state store provider.
    """
    writer = writer.option(
        "checkpointLocation", f"{out.path}/progress/{checkpoint_name}"
    )
    provider = (
        out.spark.conf.get(_STATE_STORE_CONFIG_KEY, None)
        or _ROCKSDB_STATE_STORE_PROVIDER
    )
    with setting(out.spark, _STATE_STORE_CONFIG_KEY, provider):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    out: OutputFolder,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its tag.

    On restart, Spark replays the uncommitted batch with the same tag. Writes to saved tables are
    idempotent per tag, so each batch takes effect exactly once.
    """
    writer = stream_df.writeStream.outputMode(output_mode)
    run_available_now(
        writer.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_tag(batch_id))
        ),
        out,
        checkpoint_name,
    )
