"""Streaming jobs that extract text and update the corpus as responses and search hits arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casemill.operators.changes import extract_corpus_cells
from casemill.operators.extraction import extract_texts
from casemill.plans import job
from casemill.plans.refresh import IncrementalCorpus
from casemill.sources.inputs import read_stream
from casemill.sources.outputs import OutputFolder
from casemill.streaming.runner import run_available_now, for_each_batch


@job
def stream_parse_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract text from incoming responses and route each to one of three partitions.

    The partitions are ``route=text``, ``route=missing`` and ``route=corrupt``; only the last keeps
    the raw bodies. They share one file sink, so each batch commits atomically across all three.
    """
    out = OutputFolder(spark, out_dir)
    route = (
        when(col("corrupt"), "corrupt")
        .when(col("opinion_text").isNull(), "missing")
        .otherwise("text")
    )
    routed_df = extract_texts(read_stream(spark, data_dir, "response_log")).select(
        "seq",
        "case_id",
        "opinion_text",
        when(col("corrupt"), col("response_data")).alias("response_data"),
        route.alias("route"),
    )
    path = f"{out.path}/routed_responses"
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", path)
    )
    run_available_now(writer, out, "parse")
    saved_df = spark.read.schema(routed_df.schema).parquet(path)
    return saved_df.select("seq", "case_id", "route", "opinion_text")


@job
def stream_merge_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge responses and search hits into the corpus, including late and out-of-order data."""
    out = OutputFolder(spark, out_dir, "streamed_corpus")
    cells_df, columns = extract_corpus_cells(
        read_stream(spark, data_dir, "response_log").withColumnRenamed("seq", "place"),
        read_stream(spark, data_dir, "search_hits").withColumnRenamed(
            "hit_seq", "place"
        ),
    )
    corpus = IncrementalCorpus(out, cells_df.schema, columns)
    for_each_batch(cells_df, out, "merge", corpus.add)
    return corpus.cases.read()
