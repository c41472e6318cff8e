"""The output directory for a job's tables, exports and reports."""

import copy
import hashlib
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.runtime import new_checkpoint_path
from casemill.sources import files
from casemill.sources.formats import write_csv, write_csv_file
from casemill.sources.inputs import fingerprint_tables
from casemill.sources.saved import (
    FULL_PART,
    KeyedTable,
    PartFolder,
    SavedTable,
    SortedTable,
)

logger = logging.getLogger("casemill")


class OutputFolder:
    """Manages named outputs under ``path``, which defaults to a new checkpoint subdirectory."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, purpose: str | None = None
    ):
        """Initialize the directory. Resumable jobs pass a ``purpose`` to claim it exclusively."""
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_checkpoint_path(spark)
        self.version = "unchecked"
        self._is_named = bool(path)
        logger.info("Outputs go to %s", self.path)
        if path and purpose:
            self._claim(purpose)

    def built_from(self, data_dir: str, *tables: str) -> "OutputFolder":
        """Return a copy whose ``version`` includes the current fingerprint of these input tables.

        The version is part of stage and model names, so they are not reused when the input changes.
        Without an explicit path the outputs are not meant to be resumed, and ``self`` is returned.
        """
        if not self._is_named:
            return self
        fingerprint = (
            f"{self.version} {fingerprint_tables(self.spark, data_dir, tables)}"
        )
        versioned = copy.copy(self)
        versioned.version = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        return versioned

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> SavedTable:
        """Return a handle to the named table, which may not exist yet."""
        return SavedTable(self.spark, f"{self.path}/{name}", schema, file_format)

    def sorted_table(
        self, name: str, schema: StructType | str, key: str, page_rows: int
    ) -> SortedTable:
        """Return a handle to the named table that supports appends and lookups by ``key``."""
        return SortedTable(self.spark, f"{self.path}/{name}", schema, key, page_rows)

    def keyed_table(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> KeyedTable:
        """Return a handle to the named table that supports upserts by ``key``."""
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, key)

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, df.schema, file_format)
        table.replace(df)
        return table.read()

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's saved result, building it unless it is complete for this input version."""
        table = self.table(name)
        if [part.tag for part in table.current_parts()] == [self.version]:
            logger.info("Stage %s is already finished", name)
            return table.read()
        df = build()
        df.write.parquet(table.next_path(FULL_PART, self.version))
        return self.table(name, df.schema).read()

    def export(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, str], None] = write_csv,
    ) -> str:
        """Export files for external tools (default: CSV with headers) and return their directory."""
        path = self._next_path(name)
        write(df, path)
        return path

    def export_file(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, str], None] = write_csv_file,
    ) -> str:
        """Export a single file, such as ``corpus.csv`` in a new part of ``corpus_csv``."""
        part_dir = self._next_path(name.replace(".", "_"))
        write(df, f"{part_dir}/{name}")
        files.write_new_file(self.spark, f"{part_dir}/_SUCCESS", "")
        return f"{part_dir}/{name}"

    def report(self, name: str, **metrics: object) -> None:
        """Log metrics and save them as a JSON report."""
        report_json = json.dumps(metrics)
        logger.info("%s: %s", name, report_json)
        part_dir = self._next_path(f"reports/{name}")
        files.write_new_file(self.spark, f"{part_dir}/report.json", report_json + "\n")

    def _claim(self, purpose: str) -> None:
        """Write or check the ownership marker so a job cannot resume from another job's tables."""
        prefix = f"{self.path}/_purpose-"
        owners = [
            path.rsplit("-", 1)[1] for path in files.find(self.spark, f"{prefix}*")
        ]
        if not owners:
            files.write_new_file(self.spark, prefix + purpose, "")
        elif owners != [purpose]:
            raise ValueError(
                f"{self.path} holds the work of {owners[0]}, not of {purpose}"
            )

    def _next_path(self, name: str) -> str:
        return PartFolder(self.spark, f"{self.path}/{name}").next_path()
