"""Blocks of documents, for operators that shuffle a record for every word or few bytes.

One Spark row per record would shuffle many times the corpus size. Instead, each block combines its
duplicate records map-side and sends one row of arrays to each hash bucket; the buckets respond in
the same way. There are about as many buckets as blocks.

If millions of blocks wrote to every bucket, each row would hold only one record, and a hot key
would reach its bucket millions of times. Fan-in and fan-out are therefore capped at
``MAX_PARTNERS``. With more blocks than that, buckets merge their input and forward it as if they
were blocks, as in a butterfly all-reduce (Zhao and Canny, 2014). Two such hops handle petabytes,
and task memory scales with the block size rather than the corpus size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, spark_partition_id

from casemill.llm.kernels.arrays import lengths_to_bounds, rebatch
from casemill.llm.kernels.parcels import ShuffleHop, ForwardedHop, plan_hops
from casemill.runtime import row_index_in_partition, setting, checkpoint_to_parquet

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_TASK = 32
# At this fan-out, each row still holds about twenty of a block's n-grams.
MAX_PARTNERS = 2**15
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Blocks:
    """Whole documents, packed into ``rows`` of about ``block_bytes`` of text each.

    Blocks are checkpointed to shared storage, so a retry cannot change their boundaries or ids.
    Like bucket ids, ``block_id`` is contiguous from 0. Both are assigned to tasks round-robin,
    because hash partitioning so few large keys would give some tasks twice the average load.
    Blocks route their records using ``first_hop``.
    """

    def __init__(
        self,
        docs: DataFrame,
        pack: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
        block_bytes: int = BLOCK_BYTES,
    ):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(pack, rebatch(batches, "text", block_bytes))

        position_cols = {
            "part": spark_partition_id(),
            "place": row_index_in_partition(),
        }
        packed = checkpoint_to_parquet(
            docs.mapInArrow(pack_batches, schema).withColumns(position_cols)
        )
        sizes = packed.groupBy("part").count().toArrow()
        offsets = lengths_to_bounds(
            np.bincount(sizes["part"], sizes["count"]).astype(np.int64)
        )
        block_id = lit(offsets)[col("part")] + col("place")
        self.rows = packed.withColumn("block_id", block_id).drop(*position_cols)
        self.first_hop, *self._later_hops = plan_hops(
            max(int(offsets[-1]), 1), MAX_PARTNERS
        )
        self._n_buckets = self.first_hop.n_partners ** (1 + len(self._later_hops))
        self._spark = docs.sparkSession

    def map(self, step: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``step`` to each block, passed as a single-row table."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from step(pa.table(batch.slice(i, 1))).to_batches()

        return self.rows.mapInArrow(map_blocks, schema)

    def map_with(
        self,
        responses: DataFrame,
        step: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but ``step`` also receives any ``responses`` with the same ``block_id``."""
        cogrouped = self._deal(self.rows, "block_id").cogroup(
            self._deal(responses, "block_id")
        )
        return cogrouped.applyInArrow(lambda block, rows: step(block, rows), schema)

    def per_bucket(
        self, rows: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``step`` to the ``rows`` of each ``bucket``, which must be bounded in size."""
        buckets = self._deal(rows, "bucket")
        return _checkpoint_and_clean_shuffles(
            buckets.applyInArrow(lambda bucket: step(bucket), schema)
        )

    def exchange(
        self,
        messages: DataFrame,
        merge: Callable[[pa.Table, ShuffleHop], pa.Table],
        merged_schema: str,
        respond: Callable[[pa.Table, ForwardedHop | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``messages`` by ``bucket`` and apply ``respond`` to each bucket.

        Before the last hop, a bucket first combines its messages with ``merge`` and forwards them,
        and ``respond`` also receives the responses from the next hop.
        """

        def run_hops(incoming: DataFrame, hops: list[ShuffleHop]) -> DataFrame:
            buckets = self._deal(incoming, "bucket")
            if not hops:
                return buckets.applyInArrow(lambda rows: respond(rows, None), schema)
            hop, *remaining_hops = hops
            merged = buckets.applyInArrow(lambda rows: merge(rows, hop), merged_schema)
            grouped_responses = self._deal(run_hops(merged, remaining_hops), "block_id")
            cogrouped = self._deal(incoming, "bucket").cogroup(grouped_responses)
            return cogrouped.applyInArrow(
                lambda rows, responses: respond(rows, ForwardedHop(hop, responses)),
                schema,
            )

        return _checkpoint_and_clean_shuffles(run_hops(messages, self._later_hops))

    def _deal(self, rows: DataFrame, id_col: str) -> GroupedData:
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(
            self._n_buckets, max(shuffle_partitions, self._n_buckets // BLOCKS_PER_TASK)
        )
        keyed = rows.toDF(*rows.columns).withColumn("turn", col(id_col).cast("int"))
        return keyed.repartitionById(n_tasks, "turn").groupBy("turn")


def _checkpoint_and_clean_shuffles(responses: DataFrame) -> DataFrame:
    """Checkpoint the responses, which are much smaller than the shuffled input, to shared storage.

    The upstream shuffle files are released immediately instead of at a later garbage collection.
    """
    with setting(responses.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint_to_parquet(responses)
