"""Read corpus tables and sample labelled examples from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.sources import filesystem
from rxmill.sources.tables import repartition_for_parsing


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the table at ``<folder>/<name>.parquet``."""
    path = f"{folder}/{name}.parquet"
    filesystem.require_path(spark, path, f"{name} table")
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus documents, with enough partitions to use all cores."""
    documents = read_table(spark, folder, "documents")
    return repartition_for_parsing(documents, f"{folder}/documents.parquet", "doc_id")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the crawled pages of a corpus, with enough partitions to use all cores."""
    pages = read_table(spark, folder, "pages")
    return repartition_for_parsing(pages, f"{folder}/pages.parquet", "page_id")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the documents for up to ``max_examples`` labelled ids, sampled by id hash."""
    doc_ids = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    return documents.join(
        F.broadcast(doc_ids.limit(max_examples)), "doc_id", "left_semi"
    )
