"""Compressed shards of training token ids with random access.

Each shard stores a Re-Pair grammar: the rules, their expansion lengths and the remaining symbols.
Any token range can be decoded without decompressing the rest. Each task writes its shards to one
Parquet file in ``shards``, one row group per shard, so the file footer serves as the offset index.
The ``parts`` table maps each task's file to its offset in the global token stream.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)

from casemill.llm.documents import doc_id
from casemill.llm.kernels.arrays import lengths_to_bounds, rebatch
from casemill.llm.kernels.encoding import Encoder
from casemill.llm.kernels.shards import build_shard, decode_documents, decode_span
from casemill.llm.vocabularies import read_vocabulary
from casemill.operators.lookups import lookup_join
from casemill.runtime import get_core_count

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Text bytes per shard and per task. Large tasks can reuse the encoding of most words.
SHARD_BYTES = 4 * 2**20
PART_BYTES = 256 * 2**20

_SHARDS_SCHEMA = """
    part bigint, before bigint, n_tokens bigint, n_docs bigint, n_rules bigint, n_bytes bigint,
    content binary
"""
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the shards in id order to a new ``path``.

    A null or empty text produces only the end id. Null ids sort last, ties are broken by text hash,
    and duplicate rows are preserved. Texts are never truncated or split across shards, and other
    columns are ignored. Empty input produces an empty catalogue.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    texts = docs.select(doc_id(), col("text").cast("string"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    cores = get_core_count(spark)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = texts.repartitionByRange(
        cores * math.ceil(n_bytes / PART_BYTES / cores), *sort_keys
    )
    partitioned = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "part", spark_partition_id()
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = None, 0
        for batch in rebatch(batches, "text", shard_bytes):
            encoder = encoder or Encoder(broadcast_vocab.value)
            ids, lengths = encoder.encode(batch["text"])
            # Release Arrow's unused pool memory so that NumPy can use it to build the grammar.
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, lengths_to_bounds(lengths)[1:], end_id)
            shard = build_shard(batch["doc_id"], ids, lengths + 1)
            location = {"part": batch["part"][0].as_py(), "before": token_offset}
            yield pa.RecordBatch.from_pylist([location | shard])
            token_offset += len(ids)

    partitioned.mapInArrow(encode_shards, _SHARDS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")
    part_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    # The unpartitioned window is small: one row per task that wrote shards.
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    part_sizes.withColumn("part_start", part_start).write.parquet(f"{path}/parts")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Return each shard's ``start`` token offset and sizes without reading its grammar."""
    return _with_start_offsets(_read_shards(spark, path), path).drop("content")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is binary with four bytes per id. Decode it with ``numpy.frombuffer(ids, "<u4")``.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                yield from decode_documents(content.as_buffer(), start)

    shards = _with_start_offsets(_read_shards(spark, path), path).select(
        "start", "content"
    )
    return shards.mapInArrow(
        decode_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the tokens in ``[start, end)`` as one ``start, ids`` row per overlapping shard.

    Only the overlapping shards are read, and only the requested range is decoded.
    """
    shard_start = col("start")
    shard_end = col("start") + col("n_tokens")
    parts = spark.read.parquet(f"{path}/parts").filter(col("part_start") < end)
    overlapping_parts = parts.filter(col("part_start") + col("part_tokens") > start)
    first_part, last_part = overlapping_parts.agg(F.min("part"), F.max("part")).first()
    shards = _with_start_offsets(
        _read_shards(spark, path).filter(col("part").between(first_part, last_part)),
        path,
    )
    span_start = greatest(shard_start, lit(start))
    span_end = least(shard_end, lit(end))

    # Filter on stored columns so predicate pushdown skips other shards in the first and last files.
    part = col("part")
    token_offset = col("before")
    offset_bounds = F.min(when(part == first_part, token_offset)), F.max(
        when(part == last_part, token_offset)
    )
    min_offset, max_offset = (
        shards.filter(span_start < span_end).agg(*offset_bounds).first()
    )
    shards = shards.filter((part > first_part) | (token_offset >= min_offset))
    shards = shards.filter((part < last_part) | (token_offset <= max_offset))

    @arrow_udf("binary")
    def decode(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = zip(contents, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [decode_span(content.as_buffer(), lo, hi) for content, lo, hi in spans],
            pa.binary(),
        )

    ids = decode("content", span_start - shard_start, span_end - shard_start)
    return shards.filter(span_start < span_end).select(
        span_start.alias("start"), ids.alias("ids")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_start_offsets(shards: DataFrame, path: str) -> DataFrame:
    joined = lookup_join(
        shards, shards.sparkSession.read.parquet(f"{path}/parts"), ["part"]
    )
    start = (col("part_start") + col("before")).alias("start")
    return joined.select(start, *shards.columns)
