"""Crash-safe tables that use compaction to stay efficient over any number of batches.

A table is a directory of numbered parts, such as ``000001-all`` and ``000002-add-batch7``. Every
write creates a new part, which is committed once Spark writes its ``_SUCCESS`` marker. Nothing is
overwritten, so a failed write leaves the previous data readable. An ``all`` part supersedes all
earlier parts, and ``000017-from10`` compacts and supersedes the small parts 10 to 17. The table
consists of the parts that have not been superseded. Concurrent writers are not supported.
"""

import json
import math
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import max_by, regexp_extract, struct, xxhash64
from pyspark.sql.types import StructType

from casemill.runtime import empty_table
from casemill.sources import files

FULL_PART = "all"
APPEND_PART = "add"
# Tag for the write that imports an input table, so that a rerun does not import it again.
IMPORTED = "imported"

# Compaction requires at least MERGED_PARTS adjacent parts totalling at least MERGE_GROWTH times the
# largest one. This bounds write amplification: a row is rewritten only when its part quadruples.
MERGED_PARTS = 8
MERGE_GROWTH = 4
TARGET_FILE_BYTES = 128 * 2**20

_PART_NAME_PATTERN = re.compile(
    rf"(\d+)-({FULL_PART}|{APPEND_PART}|from(\d+)_\w+)(?:-(.+))?"
)
_BATCH_TAG_PATTERN = re.compile(r"batch(0|[1-9]\d*)")
# Sidecar file in which a part records the tags of the parts it supersedes.
_EARLIER_TAGS_FILE = "_earlier_tags.json"


class UnreadableTableError(OSError):
    """Raised when a table's path contains something other than a saved table."""


class Part(NamedTuple):
    """A part directory covering the writes numbered ``first`` to ``number``.

    ``tag`` is an idempotency key used to detect duplicate writes.
    """

    number: int
    first: int
    tag: str | None
    path: str


def batch_tag(number: int) -> str:
    """Return a micro-batch's tag. Batches commit in order, so it also covers all earlier ones."""
    return f"batch{number}"


class PartFolder:
    """A directory of numbered parts in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: set[Part] = set()

    def current_parts(self) -> list[Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        current = []
        for part in sorted(
            self._all_parts(), key=lambda part: (-part.number, part.first)
        ):
            if (not current or part.number < current[-1].first) and self._is_finished(
                part
            ):
                current.append(part)
        return current[::-1]

    def current_paths(self) -> list[str]:
        """Return the paths of the current parts."""
        return [part.path for part in self.current_parts()]

    def unused_paths(self) -> list[str]:
        """Return superseded and uncommitted paths, safe to delete while no job uses the table."""
        return sorted(
            {part.path for part in self._all_parts()} - set(self.current_paths())
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.current_parts())

    def next_path(self, kind: str = FULL_PART, tag: str | None = None) -> str:
        """Return the path for the next part."""
        number = max((part.number for part in self._all_parts()), default=0) + 1
        return f"{self.path}/{number:06d}-{kind}" + (f"-{tag}" if tag else "")

    def _is_finished(self, part: Part) -> bool:
        if part not in self._finished and files.exists(
            self.spark, f"{part.path}/_SUCCESS"
        ):
            self._finished.add(part)
        return part in self._finished

    def _all_parts(self) -> list[Part]:
        if files.is_file(self.spark, self.path):
            raise UnreadableTableError(f"{self.path} is a file, not a saved table")
        part_paths = files.find(self.spark, f"{self.path}/[!._]*")
        return [self._as_part(path.rsplit("/", 1)[1]) for path in part_paths]

    def _as_part(self, name: str) -> Part:
        if (match := _PART_NAME_PATTERN.fullmatch(name)) is None:
            raise UnreadableTableError(
                f"{self.path}/{name} is not a part of a saved table"
            )
        number, kind, first, tag = match.groups()
        first = 0 if kind == FULL_PART else int(first or number)
        return Part(int(number), first, tag, f"{self.path}/{name}")


class SavedTable(PartFolder):
    """A table that supports full replacement and appends.

    An append first compacts small parts of similar size. A superseded part written by this instance
    is deleted by the following write, so a DataFrame from ``read`` stays valid across one write.
    Parts from earlier runs are never deleted; ``unused_paths`` lists those that can be cleaned up.
    """

    # Parts of at least this size are few, so they are excluded from compaction.
    settled_bytes = 64 * 2**30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.file_format = file_format
        self._own_paths: set[str] = set()
        self._sizes: dict[Part, int] = {}

    def read(self) -> DataFrame:
        """Return the current snapshot. Before the first write, a table with a schema is empty."""
        return self._combine(self.current_parts())

    def read_tagged(self, tag: str) -> DataFrame:
        """Return the rows written with ``tag``. Only reliable until the next write."""
        return self._load([part for part in self.current_parts() if part.tag == tag])

    def has(self, tag: str) -> bool:
        """Return whether a write with ``tag`` was committed, even if its part is now superseded."""
        tags = self._tags(self.current_parts())
        return _drop_old_batch_tags(tags | {tag}) == tags

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``rows``, unless ``tag`` is already committed."""
        if tag is None or not self.has(tag):
            parts = self._tidied_parts()
            self._write(rows, self.next_path(FULL_PART, tag), parts)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows``, unless ``tag`` is already committed."""
        if tag is None or not self.has(tag):
            if small_parts := self._parts_to_merge(self._tidied_parts()):
                self._merge(small_parts)
            self._write(rows, self.next_path(APPEND_PART, tag), [])

    def _write(
        self, rows: DataFrame, path: str, superseded_parts: Sequence[Part]
    ) -> None:
        if tags := self._tags(superseded_parts):
            files.write_new_file(
                self.spark, f"{path}/{_EARLIER_TAGS_FILE}", json.dumps(sorted(tags))
            )
        self._writer(rows).save(
            path, self.file_format, "append" if tags else "errorifexists"
        )
        self._own_paths.add(path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _tidied_parts(self) -> list[Part]:
        """Delete superseded parts written by this instance and return the current parts."""
        parts = self.current_parts()
        for path in self._own_paths - {part.path for part in parts}:
            files.remove_owned_dir(self.spark, path)
            self._own_paths.remove(path)
        self._finished.intersection_update(parts)
        return parts

    def _parts_to_merge(self, parts: list[Part]) -> list[Part]:
        """Return the longest run of adjacent parts that meets the compaction thresholds, if any."""
        if len(parts) < MERGED_PARTS:
            return []
        self._sizes = {
            part: self._sizes.get(part) or files.get_total_bytes(self.spark, part.path)
            for part in parts
        }
        sizes = list(self._sizes.values())
        longest_run = []
        for start in range(len(parts)):
            total_size = max_size = 0
            for count, size in enumerate(sizes[start:], start=1):
                if size >= self.settled_bytes:
                    break
                total_size = total_size + size
                max_size = max(max_size, size)
                if (
                    count >= max(MERGED_PARTS, len(longest_run))
                    and total_size >= MERGE_GROWTH * max_size
                ):
                    longest_run = parts[start : start + count]
        return longest_run

    def _merge(self, parts: list[Part]) -> None:
        n_files = math.ceil(
            max(sum(map(self._sizes.get, parts)), 1) / TARGET_FILE_BYTES
        )
        # The random suffix keeps a retry from reusing the directory of a failed attempt.
        name = f"{parts[-1].number:06d}-from{parts[0].first}_{uuid.uuid4().hex[:8]}"
        self._write(
            self._combine(parts).coalesce(n_files), f"{self.path}/{name}", parts
        )

    def _tags(self, parts: Sequence[Part]) -> set[str]:
        tags = set()
        for part in parts:
            tags_path = f"{part.path}/{_EARLIER_TAGS_FILE}"
            if part.first < part.number and files.exists(self.spark, tags_path):
                tags.update(json.loads(files.read_file(self.spark, tags_path)))
            if part.tag:
                tags.add(part.tag)
        return _drop_old_batch_tags(tags)

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        return self._load(parts)

    def _load(self, parts: Sequence[Part]) -> DataFrame:
        if parts:
            reader = self.spark.read.options(
                mode="FAILFAST", mergeSchema=len(parts) > 1
            )
            return reader.load(
                [part.path for part in parts], self.file_format, self.schema
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been saved in {self.path}")
        return empty_table(self.spark, self.schema)


class SortedTable(SavedTable):
    """A table whose parts are sorted by ``key``, with at most ``page_rows`` rows per Parquet page.

    Parquet stores min/max statistics for each row group and page, so ``filter_by_keys`` reads about
    one page per part for each key, regardless of table size.
    """

    # Number of pages whose min/max statistics are fetched in one read.
    _PAGES_PER_ROW_GROUP = 2048

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        page_rows: int,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.page_rows = page_rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        parquet_options = {
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": self.page_rows,
            "parquet.block.row.count.limit": self.page_rows * self._PAGES_PER_ROW_GROUP,
            # Delta encoding compresses sorted keys well and avoids reading a dictionary page first.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
        }
        # Salt with the row hash so that a hot key can span several range partitions.
        return rows.orderBy(self.key, xxhash64(*rows.columns)).write.options(
            **parquet_options
        )


class KeyedTable(SavedTable):
    """A merge-on-read table with one row per non-null key. An upsert writes only changed rows."""

    # Large parts are eventually compacted too, because compaction drops their stale rows.
    settled_bytes = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert or replace ``rows`` by key, unless ``tag`` is already committed."""
        self.append(rows, tag)

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        """Return the latest row per key. The oldest part, usually the largest, is only filtered."""
        if len(parts) < 2:
            return self._load(parts)
        base_df = self._load(parts[:1])
        updates_df = self._load(parts[1:])
        if len(parts) > 2:
            part_number = regexp_extract(
                "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*$", 1
            )
            latest = max_by(struct(*base_df.columns), part_number.cast("bigint")).alias(
                "latest"
            )
            updates_df = updates_df.groupBy(self.key).agg(latest).select("latest.*")
        unchanged_df = base_df.join(updates_df, self.key, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(updates_df)


def _drop_old_batch_tags(tags: set[str]) -> set[str]:
    batch_ids = sorted(
        int(match[1]) for match in map(_BATCH_TAG_PATTERN.fullmatch, tags) if match
    )
    return tags - set(map(batch_tag, batch_ids[:-1]))
