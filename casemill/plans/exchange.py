"""Export data for other tools and read it back to verify that the round trip is lossless."""

from pyspark.sql import DataFrame, SparkSession

from casemill.plans import job
from casemill.sources.formats import read_csv, read_json_arrays, write_json_arrays
from casemill.sources.inputs import read_table
from casemill.sources.outputs import OutputFolder


@job
def hits_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the nested hits as one JSON array per file, then read them back."""
    hits = read_table(spark, data_dir, "search_hits")
    path = OutputFolder(spark, out_dir).export(
        "hit_arrays_json", hits, write_json_arrays
    )
    return read_json_arrays(spark, path, hits.schema)


@job
def archive_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the archive, including full opinion texts, as CSV with a header, then read it back."""
    cases = read_table(spark, data_dir, "case_archive")
    path = OutputFolder(spark, out_dir).export("archive_csv", cases)
    return read_csv(spark, path, cases.schema)
