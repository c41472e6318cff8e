"""Reading and writing Zstandard-compressed WARC archives (``.warc.zst``).

An archive starts with a skippable frame that holds its compression dictionary. Each record is a
separate frame, so it can be decoded from its offset and corruption does not affect other records.
"""

import math
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, length, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.llm.binary_files import read_pieces, write_files
from casemill.llm.kernels.arrays import rebatch
from casemill.llm.kernels.warc import (
    EMPTY_SKIPPABLE_FRAME,
    MAX_RECORD_BYTES,
    PIECE_SEPARATOR,
    ArchiveWriter,
    read_archive,
    streamed_files,
)
from casemill.operators.lookups import lookup_join
from casemill.runtime import checkpoint_to_parquet

ARCHIVE_BYTES = 4 * 2**30
_CHUNK_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 2**10
_RECORDS_SCHEMA = """
    file string, offset bigint, frame_bytes bigint, record_type string,
    headers map<string, string>, payload binary, payload_digest string, error string
"""


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits. Duplicates of that row are also responses, as
    are pages whose payload occurs only with null ids. A null ``html`` becomes an empty payload, a
    null ``url`` becomes ``about:blank``, and other columns are ignored. Each task rolls over to a
    new archive after ``archive_bytes`` of payloads, but never splits a page. Empty input produces
    no archives. A record larger than ``max_record_bytes`` raises an error, since the reader would
    reject it.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string").cast("binary"),
        payload.alias("payload"),
        sha2(payload, 256).alias("payload_key"),
    )
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("n_pages"))
        .where(col("n_pages") > 1)
        .drop("n_pages")
    )

    chunks_per_archive = math.ceil(archive_bytes / _CHUNK_BYTES)

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rebatch(batches, "payload", archive_bytes // chunks_per_archive)
        for chunk_index, batch in enumerate(chunks):
            if chunk_index % chunks_per_archive == 0:
                writer = ArchiveWriter(warc_date, max_record_bytes)
            yield pa.record_batch({"content": [writer.chunk(batch.to_pylist())]})

    pages_with_originals = lookup_join(hashed_pages, originals, ["payload_key"], "left")
    contents = pages_with_originals.mapInArrow(encode_archives, "content binary")
    write_files(contents, path, ".warc.zst", EMPTY_SKIPPABLE_FRAME, chunks_per_archive)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all records from the ``.zst`` files at ``path``, streaming archives of any size.

    Returns ``file, offset, frame_bytes, record_type``, ``headers`` keyed by lowercase name, the
    ``payload`` without HTTP headers, its ``payload_digest`` (Base32 SHA-1), ``payload_bytes``,
    ``record_id``, ``url`` and ``page_id``. Revisits have no payload; see ``resolve_revisits``.

    Validates frame checksums, the version, required headers, the length, the trailing blank line
    and the digest. An invalid record becomes a row with an ``error`` and no payload, and reading
    continues. The same applies to records larger than ``max_record_bytes``: each record is one row,
    and the limit prevents a small frame from decompressing beyond a task's memory. Spark itself
    limits a value to 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file, chunks in streamed_files(batches):
            for record in read_archive(chunks, max_record_bytes):
                buffer.append({"file": file} | record)
                buffered_bytes += len(record.get("payload") or b"") + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    headers = col("headers")
    derived_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "record_id": headers["warc-record-id"],
        "url": headers["warc-target-uri"],
        "page_id": headers["page-id"].try_cast("bigint"),
    }
    file_chunks = read_pieces(spark, path, ".zst", PIECE_SEPARATOR)
    return file_chunks.mapInArrow(parse_records, _RECORDS_SCHEMA).withColumns(
        derived_columns
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response for ``payload_bytes`` and ``refers_to`` (its ``page_id``).

    ``payload`` is also filled in if the column is present. A revisit stays unresolved if no valid
    response matches its referenced id and digest. ``records`` is scanned several times, so
    materialize it first.
    """
    payload_columns = [
        name for name in ("payload", "payload_bytes") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_columns)
    revisits = revisits.withColumn("response_id", col("headers")["warc-refers-to"])
    responses = (
        records.where(col("record_type") == "response")
        .withColumnRenamed("record_id", "response_id")
        .join(
            checkpoint_to_parquet(revisits.select("response_id").distinct()),
            "response_id",
            "left_semi",
        )
        .groupBy("response_id", "payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            *(first(name).alias(name) for name in payload_columns)
        )
    )
    # AQE can split a skewed payload's revisits only if the other side of the join is materialized.
    resolved = revisits.join(
        checkpoint_to_parquet(responses), ["response_id", "payload_digest"], "left"
    )
    non_revisits = records.where(~is_revisit)
    return non_revisits.unionByName(
        resolved.drop("response_id"), allowMissingColumns=True
    )
