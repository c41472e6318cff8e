"""Per-field or per-section token counts that sum to the document's token count.

Tokens can span section boundaries, so encoding sections separately produces different tokens from
those a model sees. Instead, each document is encoded once and token character spans are joined to
section spans. A token that crosses a boundary is assigned to one section by a configurable rule.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from casemill.llm.documents import BATCH_BYTES, doc_id
from casemill.llm.kernels.arrays import list_lengths, slice_by_size, sums, text_bytes
from casemill.llm.kernels.attribution import (
    BOUNDARY_RULES,
    SPLIT_PATTERN,
    ByteTokenizer,
    count_section_tokens,
)
from casemill.llm.vocabularies import read_vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"

_SECTIONS_TYPE = "array<struct<name string, text string>>"
_COUNTS_SCHEMA = """
    doc_id bigint, section_no bigint, section string, char_start bigint, char_end bigint,
    n_tokens bigint, n_crossing bigint, doc_tokens bigint
"""


def line_sections(text_col: str = "text") -> Column:
    """Split text into one section per line, named ``line`` or ``blank``, keeping line breaks."""

    def to_section(line: Column) -> Column:
        return struct(when(line.rlike(r"\S"), "line").otherwise("blank"), line)

    return transform(regexp_extract_all(text_col, lit(r"[^\n]++\n?|\n"), 0), to_section)


def field_sections(*col_names: str, separator: str = "\n") -> Column:
    """Build a section named after each column, with ``separator`` sections in between."""
    separator_section = struct(
        lit("separator").alias("name"), lit(separator).alias("text")
    )
    fields = (
        struct(lit(name).alias("name"), col(name).cast("string").alias("text"))
        for name in col_names
    )
    return array(
        *[section for field in fields for section in (separator_section, field)][1:]
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    rank_file: str = RANK_FILE,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens in ``sections``, a ``name, text`` array whose texts concatenate to the document.

    ``rule`` assigns a token that spans several sections to the ``first``, the ``last``, or the one
    containing most of its characters (``majority``, with ties going to the earliest section).

    Returns one row per section: ``doc_id``, zero-based ``section_no``, ``section`` (the name),
    ``char_start`` and ``char_end`` in code points, ``n_tokens``, ``n_crossing`` (tokens shared with
    other sections) and ``doc_tokens`` (the document's sum of ``n_tokens``). Null texts are treated
    as empty, and empty sections get no tokens. A document without sections gets one empty, unnamed
    section. Each row is encoded independently and in full, with no shuffle, so null ids and
    duplicate rows are preserved. Empty input returns no rows.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"The rule is one of {', '.join(BOUNDARY_RULES)}, not {rule}")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(rank_file)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(broadcast_ranks.value, pattern)
        for batch in batches:
            section_sizes = text_bytes(batch["sections"].flatten().field("text"))[1]
            for row_slice in slice_by_size(
                sums(section_sizes, list_lengths(batch["sections"])), BATCH_BYTES
            ):
                yield count_section_tokens(batch[row_slice], tokenizer, rule)

    doc_sections = docs.select(
        doc_id(), sections.cast(_SECTIONS_TYPE).alias("sections")
    )
    default_sections = array(struct(lit(None), lit(""))).cast(_SECTIONS_TYPE)
    sections_or_default = when(size("sections") > 0, col("sections")).otherwise(
        default_sections
    )
    return doc_sections.withColumn("sections", sections_or_default).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )
