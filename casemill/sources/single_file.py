"""Concatenate Spark part files into a single file for tools that require one."""

import os
import re
import shutil
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from casemill.sources import files

_LOCAL_FS_SCHEME = "file:"


def write_single_file(
    spark: SparkSession,
    path: str,
    header: str,
    write_parts: Callable[[str], None],
    footer: str = "",
) -> None:
    """Concatenate ``header``, Spark's part files and ``footer`` into a new file at ``path``.

    The file becomes visible only when complete. On a mounted file system, executors copy each part
    to its offset, while HDFS concatenates without copying. The bytes are streamed through the
    driver only if the storage supports neither.
    """
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_dir = files.create_temp_dir(
        spark, os.path.dirname(path) or ".", hidden=True
    )
    parts_dir = f"{staging_dir}/parts"
    write_parts(parts_dir)
    files.write_new_file(spark, f"{parts_dir}/head", header)
    if footer:
        files.write_new_file(spark, f"{parts_dir}/tail", footer)
    data_files = sorted(
        files.find(spark, f"{parts_dir}/part-*"), key=_part_file_sort_key
    )
    parts = [
        *files.find(spark, f"{parts_dir}/head"),
        *data_files,
        *files.find(spark, f"{parts_dir}/tail"),
    ]

    merged_path = f"{os.path.dirname(parts[0])}/whole"
    concat = (
        _copy_parts_on_executors
        if merged_path.startswith(_LOCAL_FS_SCHEME)
        else files.concatenate
    )
    concat(spark, parts, merged_path)
    files.rename(spark, merged_path, path)
    files.remove_owned_dir(spark, staging_dir)


def _part_file_sort_key(part: str) -> tuple[int, ...]:
    """Return the partition id and file index. Lexicographic ordering breaks at 100,000."""
    return tuple(map(int, re.search(r"/part-(\d+)-[^/]*-c(\d+)\.\w+$", part).groups()))


def _copy_parts_on_executors(spark: SparkSession, parts: list[str], whole: str) -> None:
    """Copy each part to its offset in ``whole``. Tasks are idempotent, so executor loss is safe."""
    target_path, *source_paths = (
        path.removeprefix(_LOCAL_FS_SCHEME) for path in (whole, *parts)
    )
    *offsets, total_size = accumulate(map(os.path.getsize, source_paths), initial=0)
    with open(target_path, "xb") as target:
        target.truncate(total_size)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["source"], "rb") as source, open(
                    target_path, "r+b"
                ) as target:
                    target.seek(part["offset"])
                    shutil.copyfileobj(source, target)
            yield batch

    parts_df = spark.createDataFrame(
        pa.table({"source": source_paths, "offset": offsets})
    )
    parts_df.mapInArrow(copy_parts, parts_df.schema).write.format("noop").mode(
        "append"
    ).save()
