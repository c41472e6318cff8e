"""Read and write arbitrary binary formats through Spark's built-in text data source.

This lets Spark's commit protocol discard failed tasks' files, and works on any Hadoop file system.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.sources import files

_RENAME_THREADS = 16


def write_files(
    df: DataFrame, path: str, suffix: str, terminator: bytes, rows_per_file: int
) -> None:
    """Write each row's ``content`` plus ``terminator`` to files in the new directory ``path``.

    The text writer copies bytes unchanged but always adds a line separator. ``terminator`` is used
    as that separator, so it must be ASCII and have no effect in the target format.
    """
    writer = df.select(col("content").cast("string")).write
    writer = writer.options(maxRecordsPerFile=rows_per_file, compression="none")
    writer.text(path, lineSep=terminator.decode())

    def replace_suffix(file: str) -> None:
        files.rename(df.sparkSession, file, file.removesuffix(".txt") + suffix)

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(replace_suffix, files.find(df.sparkSession, f"{path}/part-*.txt"))
        )


def read_pieces(
    spark: SparkSession, path: str, suffix: str, separator: bytes
) -> DataFrame:
    """Split files ending in ``suffix`` on ``separator`` into ``file, file_bytes, piece`` rows.

    One task streams each file from start to end. A passthrough codec keeps the text reader from
    splitting the file across tasks, and from decompressing it based on its extension.
    """
    options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The shaded Hadoop client that ships with Spark uses this name for the same option.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
        "encoding": "ISO-8859-1",
        "lineSep": separator.decode("latin-1"),
        "pathGlobFilter": f"*{suffix}",
    }
    return spark.read.load(path, "text", **options).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_bytes"),
        col("value").cast("binary").alias("piece"),
    )
