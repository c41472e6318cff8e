"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def concatenate(spark: SparkSession, parts: list[str], path: str) -> None:
    """Concatenate ``parts`` into a new file in the same directory.

    The caller must own the part files, as they may be removed in the process.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    first, *rest = sources = [_resolve_hadoop_path(spark, part)[1] for part in parts]
    if rest and fs.getScheme() in ("hdfs", "webhdfs"):
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        paths_to_append = spark.sparkContext._gateway.new_array(path_class, len(rest))
        paths_to_append[:] = rest
        fs.concat(first, paths_to_append)
        rename(spark, parts[0], path)
        return
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for source in sources:
            with closing(fs.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


def create_temp_dir(spark: SparkSession, parent: str, hidden: bool = False) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits.

    A ``hidden`` directory is skipped when ``parent`` is read as a table.
    """
    path = f"{parent}/{'_' if hidden else ''}casemill-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
